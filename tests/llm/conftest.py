"""Small tables with odd rows for the text operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id long, key string, spans int, digest string, label int"


def prose(seed: int, words: int) -> str:
    """Made-up sentences of random words, fixed by ``seed``."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdeghilmnoprstu", k=draw.randint(2, 9))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(made))


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a table of documents, with further columns whose names operators may use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", 5, "k", 1, "d", 0) for i, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return [
        None, "", " ", "\n\n", "one", "  two  words\t", "a\r\nb\x0bc\x0c", "naïve café — 東京 😀👩‍👩‍👧 e\u0301", "\x1c\x1d odd \u00a0 spaces \u3000 here\u2028x",
        "it's we'll THEY'RE 12345 1,000.50 $$$ !!!", "x" * 20_000, "ab " * 9_000, "<s> </s> <unk> <|endoftext|> <pad>[INST]", prose(1, 300), prose(1, 300),
    ]


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
