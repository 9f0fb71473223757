import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimspark.llm import token_counts, token_files
from claimspark.llm.library_tokens import read_file

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def content(spark, tokenizer_dir):
    return read_file(spark, f"file://{tokenizer_dir}/{NAME}")


@pytest.fixture(scope="module")
def wanted(odd_texts, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, NAME))
    return [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts]


def test_files_give_every_id_back(spark, docs_of, odd_texts, content, wanted):
    folder = tempfile.mkdtemp()
    token_files.write_token_file(docs_of(enumerate(odd_texts)), content, f"{folder}/tokens", f"{folder}/staging")
    rows = sorted(token_files.read_token_file(spark, f"{folder}/tokens").collect())
    assert [r.ids for r in rows] == [[*ids, token_files.END_ID] for ids in wanted]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) for r in rows[:-1])]).tolist()
    digests = sorted(token_files.digest_token_file(spark, f"{folder}/tokens").collect())
    assert [r.ids_crc32 for r in digests] == [zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows]


def test_empty_table_and_odd_keys(spark, docs_of, content):
    folder = tempfile.mkdtemp()
    token_files.write_token_file(docs_of([]), content, f"{folder}/a", f"{folder}/b")
    assert token_files.read_token_file(spark, f"{folder}/a").count() == 0
    token_files.write_token_file(docs_of([(None, "x"), (3, "y"), (3, "y")]), content, f"{folder}/c", f"{folder}/d")
    assert sorted((r.doc_id or -1, r.start) for r in token_files.digest_token_file(spark, f"{folder}/c").collect())[0] == (-1, 0)


def test_blocks_decode_in_parts_and_notice_damage():
    draw = np.random.default_rng(3)
    ids = draw.geometric(0.01, 300_000).astype("<u4")
    found, counts = np.unique(ids, return_counts=True)
    frequencies = token_files.scaled_frequencies(counts)
    assert frequencies.sum() == 1 << token_files.SCALE_BITS and frequencies.min() > 0
    coder = token_files.Coder(found, frequencies)
    lanes, code, marks = coder.encode(ids)
    assert len(code) < ids.nbytes / 3 and len(marks) > 1
    row, word, states, crc = marks[1]
    part = coder.decode_part(code, lanes, len(ids), marks[1])
    assert (part == ids[row * lanes : row * lanes + len(part)]).all()
    with pytest.raises(ValueError, match="damaged"):
        coder.decode_part(code[: 4 * word] + bytes(len(code) - 4 * word), lanes, len(ids), marks[1])


def test_counts_come_from_the_cache_on_a_second_run(spark, docs_of, odd_texts, content, wanted):
    cache = tempfile.mkdtemp() + "/cache"
    docs = docs_of(enumerate(odd_texts))
    count = lambda: [(r.doc_id, r.n_bytes, r.n_tokens) for r in sorted(token_counts.count_tokens(docs, content, cache).collect())]
    first, stored = count(), spark.read.parquet(cache).count()
    assert first == [(i, len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(odd_texts, wanted))]
    assert count() == first and spark.read.parquet(cache).count() == stored < len(odd_texts)
    assert token_counts.count_tokens(docs_of([]), content, cache).count() == 0
