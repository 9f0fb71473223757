"""Texts as sets of word shingles, and the exact comparison of such sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.word_hashes import mixed, word_hashes

SKETCH_WORDS = 8

PLACES = mixed(np.arange(1001, 1101, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    total = np.full(last, size, np.uint64)
    for k in range(size):
        total += words[k : k + last] * PLACES[k]
    return np.unique(mixed(total))


def sketch_of(own: np.ndarray) -> np.ndarray:
    """Bit i is the parity of the shingles that fall on it: two sketches differ in at most as many
    bits as the sets do in elements."""
    bits = np.bincount((own & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def digest_of(words: np.ndarray) -> bytes:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def shingle_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``ids``."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(words, size).view(np.int64) for words in word_hashes(batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "shingles": sets})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.mapInPandas(build, "id long, shingles array<long>")


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether sizes and sketches leave room for a similarity of ``percent``.

    At similarity t the sets differ in at most (1 - t) / (1 + t) of the sum of their sizes.
    """
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    apart = sum(
        (F.bit_count(F.col(f"{left}.sketch")[i].bitwiseXOR(F.col(f"{right}.sketch")[i])) for i in range(SKETCH_WORDS)),
        F.lit(0),
    )
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * apart <= (100 - percent) * (a + b))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("own"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * both >= percent * (F.size("own") + F.size("other") - both))
        .select("a", "b")
    )
