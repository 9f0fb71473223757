import hashlib
import os
from collections import Counter

import numpy as np

from claimspark.llm import token_alignment
from claimspark.llm.token_alignment import Alignment, run_token_alignment

from .conftest import prose


def brute(texts, tokenizer_dir):
    """Alignments by the tokenizers' own libraries and loops over tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    letters = token_alignment._byte_of_character()
    links, rows = [], []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), (i for i, _ in side))) for side in (a, b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        links.append([(ends[0][e], ends[1][e]) for e in shared])
        groups = [[[str(i) for e, i in side.items() if low < e <= high] for side in ends] for low, high in zip([0, *shared], shared)]
        said = ";".join("|".join(",".join(side) for side in group) for group in groups)
        rows.append((len(a), len(b), len(shared), len(links[-1]), hashlib.sha256(said.encode()).hexdigest() if said else ""))
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(*row[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), row[4]) for row, own in zip(rows, links)]


def test_query_equals_brute_force(spark, docs_of, odd_texts, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 500)
    texts = odd_texts + ["already ▁ marked", " leads with a space", "ends with one ", "﻿mark ​ x", "ﬁ ligature ½"] + [prose(k, 50) for k in range(40)]
    docs_of(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    found = run_token_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()
    want = brute(texts, tokenizer_dir)
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found] == want
    assert sum(row[0] == 0 for row in want) == 3 and sum(row[2] for row in want) > 1000


def test_empty_table(spark, docs_of, tokenizer_dir, tmp_path):
    docs_of([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert run_token_alignment(spark, str(tmp_path)).count() == 0


def test_products_equal_dense_matrices(monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 7)
    draw = np.random.default_rng(3)
    for _ in range(30):
        a = draw.integers(1, 6, 30)
        cuts = np.sort(draw.choice(np.arange(1, a.sum()), 25, replace=False))
        b = np.diff(np.concatenate([[0], cuts, [a.sum()]]))
        found = Alignment(a, b)
        covers = [np.repeat(np.eye(len(side), dtype=int), side, axis=1) for side in (a, b)]
        dense = covers[0] @ covers[1].T
        made = np.zeros_like(dense)
        for i, j, shared in found.overlaps():
            made[i, j] = shared
        assert (made == dense).all()
        assert set(zip(*found.same_end())) == {(i, j) for i, j in zip(*np.nonzero(dense)) if np.cumsum(a)[i] == np.cumsum(b)[j]}
        i, j = found.same_group()
        assert sorted(zip(i, j)) == [(x, y) for x in range(len(a)) for y in range(len(b)) if found.group_a[x] == found.group_b[y]]
