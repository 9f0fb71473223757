import os

import tiktoken
from tiktoken.load import load_tiktoken_bpe

from claimspark.llm import byte_bpe


def test_ids_equal_those_of_the_public_library(spark, docs_of, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("check", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    docs = docs_of(enumerate(odd_texts))
    ranks = byte_bpe.read_default_ranks(spark)
    found = {r.doc_id: r.ids for r in byte_bpe.encode_documents(docs, ranks).collect()}
    assert found == {i: library.encode_ordinary(t or "") for i, t in enumerate(odd_texts)}
    assert all(r.exact for r in byte_bpe.digest_encodings(docs, ranks).collect())
    assert byte_bpe.digest_encodings(docs_of([]), ranks).count() == 0


def test_stream_of_ids_decodes_across_characters(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, byte_bpe.RANK_FILE), "rb") as file:
        bpe = byte_bpe._transducer(file.read())
    text = "😀 naïve 東京 👩‍👩‍👧"
    single = [bpe.ranks[bytes([b])] for b in text.encode()]
    parts = list(bpe.decode_stream(single))
    assert "".join(parts) == text
    assert "\ufffd" not in "".join(parts)
    # Ids are taken in runs of a fixed length, which may end inside a character.
    assert ["".join(bpe.decode_stream(single, n)) for n in (2, 3, 1000)] == [text] * 3 and bpe.decode(single) == text
    assert bpe.decode([]) == ""


def test_words_in_use_outlast_a_full_table(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, byte_bpe.RANK_FILE), "rb") as file:
        bpe = byte_bpe._transducer.__wrapped__(file.read())
    monkeypatch.setattr(byte_bpe, "MAX_WORDS", 8)
    encoded, encode_piece = [], bpe._encode_piece
    monkeypatch.setattr(bpe, "_encode_piece", lambda piece: encoded.append(piece) or encode_piece(piece))
    for i in range(20):
        assert bpe.decode(bpe.encode(f"start often w{i}")) == f"start often w{i}"
    assert encoded.count(" often") == 1
    assert len(bpe._words) + len(bpe._older_words) <= 8


def test_tokens_may_follow_each_other_as_merging_says(tokenizer_dir):
    """The quick answer for two tokens must be that of merging their joined bytes."""
    with open(os.path.join(tokenizer_dir, byte_bpe.RANK_FILE), "rb") as file:
        bpe = byte_bpe._transducer.__wrapped__(file.read())
    some = list(bpe.bytes_of)[::997] + list(bpe.bytes_of)[250:400:5]
    for first in some:
        for second in some:
            assert bpe._stay_apart(first, second) == (bpe.merge(bpe.bytes_of[first] + bpe.bytes_of[second]) == (first, second))


def test_words_are_encoded_once_whatever_follows_them(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, byte_bpe.RANK_FILE), "rb") as file:
        bpe = byte_bpe._transducer.__wrapped__(file.read())
    encoded, encode_word = [], bpe.encode_word
    monkeypatch.setattr(bpe, "encode_word", lambda word: encoded.append(word) or encode_word(word))
    text = "some unwontedness, unwontedness. unwontedness; unwontedness"
    assert bpe.decode(bpe.encode(text)) == text
    assert encoded.count(b" unwontedness") == 1
