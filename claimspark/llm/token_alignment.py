"""Which tokens of two tokenizers cover the same text, from sparse incidence matrices.

Each tokenizer gives a matrix of tokens by bytes, with a one wherever a token covers a byte. The product
of one with the transpose of the other links every two tokens that overlap and says by how many bytes.
Where tokens of both end at the same byte, the text can be cut; between two cuts lies a group. The product
of the matrices of tokens by groups links all tokens that share a group.

Matrices are kept in compressed rows and multiplied row by row (Gustavson's way) with numpy, for many texts
at once: texts lie one after another and the last byte of each is a cut, so no link crosses from one to
the next. Very long texts are multiplied in pieces between cuts.

How often two tokens are linked is counted over all texts. Of two tokens that end at the same byte, the
shorter is an ending of the longer, so there are at most as many such pairs as the vocabularies' tokens have
endings: about a million, whatever the number of texts. That makes the counts small enough for every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.byte_bpe import SPLIT_PATTERN
from claimspark.llm.library_tokens import read_file
from claimspark.settings import new_workspace

# Texts are aligned together up to about this many bytes; links are multiplied in pieces of this size.
CHUNK_BYTES = 1 << 20

STAGED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
DIGEST_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long"


class Matrix(NamedTuple):
    """Ones of a sparse matrix: row ``i`` has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def runs(lengths: np.ndarray) -> Matrix:
    """Row ``i`` covers the ``lengths[i]`` columns after those of the rows before it."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Matrix(starts, np.arange(starts[-1]))


def members(groups: np.ndarray) -> Matrix:
    """Row ``i`` has one column, ``groups[i]``."""
    return Matrix(np.arange(len(groups) + 1), groups)


def transposed(matrix: Matrix, n_columns: int) -> Matrix:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    return Matrix(np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=n_columns))]), rows[order])


def product(left: Matrix, right: Matrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left`` times ``right``, in order of rows and columns.

    Each row is the sum of the rows of ``right`` that its columns name.
    """
    rows = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    sizes = np.diff(right.starts)[left.columns]
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - ends + sizes, sizes)
    rows, columns = np.repeat(rows, sizes), right.columns[places]
    if not len(rows):
        return rows, columns, rows
    falls = (rows[1:] == rows[:-1]) & (columns[1:] < columns[:-1])
    if falls.any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])]))
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


class Alignment:
    """Two sequences of tokens that cover the same bytes, given by their lengths in bytes, none of them 0."""

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a, self.b = a, b
        self.ends_a, self.ends_b = np.cumsum(a), np.cumsum(b)
        self.cuts = np.intersect1d(self.ends_a, self.ends_b, assume_unique=True)
        self.group_a = np.searchsorted(self.cuts, self.ends_a)
        self.group_b = np.searchsorted(self.cuts, self.ends_b)

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Links of tokens that overlap, with the number of shared bytes, piece by piece."""
        pieces = np.unique(np.append(np.searchsorted(self.cuts, np.arange(CHUNK_BYTES, self.ends_a[-1:].sum(), CHUNK_BYTES)), len(self.cuts) - 1))
        from_a = from_b = 0
        for cut in self.cuts[pieces[pieces >= 0]]:
            to_a, to_b = np.searchsorted(self.ends_a, cut, "right"), np.searchsorted(self.ends_b, cut, "right")
            b = runs(self.b[from_b:to_b])
            i, j, shared = product(runs(self.a[from_a:to_a]), transposed(b, b.starts[-1]))
            yield i + from_a, j + from_b, shared
            from_a, from_b = to_a, to_b

    def same_end(self) -> tuple[np.ndarray, np.ndarray]:
        """Links of tokens that overlap and end at the same byte."""
        found = [(i[ends], j[ends]) for i, j, _ in self.overlaps() for ends in [self.ends_a[i] == self.ends_b[j]]]
        return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def same_group(self) -> tuple[np.ndarray, np.ndarray]:
        """Links of all tokens between the same two cuts."""
        i, j, _ = product(members(self.group_a), transposed(members(self.group_b), len(self.cuts)))
        return i, j


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteLevelTokenizer:
    """Ids by a byte-level BPE vocabulary in JSON. Special tokens' strings in a text are plain text."""

    def __init__(self, content: bytes) -> None:
        from tiktoken import Encoding

        vocabulary, byte_of = json.loads(content)["model"]["vocab"], _byte_of_character()
        special = {t["id"] for t in json.loads(content)["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if i not in special}
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        # Ids rise in the order of merges, so they serve as ranks.
        self._encoding = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """Ids by a sentencepiece model, which puts a space before the text itself."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Aligns texts under a byte-level vocabulary A and a sentencepiece model B."""

    def __init__(self, a: bytes, b: bytes) -> None:
        self.a, self.b = ByteLevelTokenizer(a), PieceTokenizer(b)
        self.lengths_a = np.array([len(t) for t in self.a.bytes_of])
        self.lengths_b = np.array([len(t) for t in self.b.bytes_of])
        # Each id as text, followed by what stands after it: inside and at the end of its side of a group.
        self._said = [f"{i}{mark}" for ids, marks in ((self.a.bytes_of, ",|"), (self.b.bytes_of, ",;")) for i in range(len(ids)) for mark in marks]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of ``text`` by A and by B; none unless both give its bytes back, after a space."""
        if not text:
            return [], []
        a, b, whole = self.a.encode(text), self.b.encode(text), b" " + text.encode("utf-8", "replace")
        same = b"".join(map(self.a.bytes_of.__getitem__, a)) == whole == b"".join(map(self.b.bytes_of.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Per text: tokens of A and B, groups, the groups' ids as text, and its links as pairs of ids."""
        both = [self.tokens(text) for text in texts]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*both))
        n_a, n_b = (np.cumsum([0] + [len(ids) for ids in side]) for side in zip(*both))
        found = Alignment(self.lengths_a[a], self.lengths_b[b])
        i, j = found.same_end()
        pairs = (a[i] * len(self.b.bytes_of) + b[j]).astype("<u4")
        # In the text of the groups, tokens of A come before those of B within each group.
        last_a, last_b = found.cuts[found.group_a] == found.ends_a, found.cuts[found.group_b] == found.ends_b
        in_a, in_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + in_b[found.group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + in_a[found.group_b]] = 2 * (len(self.a.bytes_of) + b) + last_b
        links, groups = np.searchsorted(i, n_a), np.append(found.group_a, len(found.cuts))[n_a]
        for k, (from_a, to_a, from_b, to_b) in enumerate(zip(n_a, n_a[1:], n_b, n_b[1:])):
            said = "".join(map(self._said.__getitem__, order[from_a + from_b : to_a + to_b].tolist()))[:-1]
            yield to_a - from_a, to_b - from_b, groups[k + 1] - groups[k], said, pairs[links[k] : links[k + 1]].tobytes()


@lru_cache(maxsize=1)
def _aligner(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)


def align_documents(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, numbers of tokens and groups, ``groups`` and ``links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``links`` holds, for every two tokens that overlap and end
    at the same byte, the id of A times the size of B plus the id of B, as little-endian 32-bit numbers.
    Null and empty texts have no tokens, nor do texts that one of the tokenizers doesn't keep byte for byte.
    Repeated rows give repeated results; other columns are ignored.
    """
    if (size := len(ByteLevelTokenizer(a).bytes_of) * len(PieceTokenizer(b).bytes_of)) > 1 << 32:
        raise ValueError(f"{size} pairs of ids need more than 32 bits")
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            ids, texts = batch["doc_id"].astype("Int64"), batch["text"].tolist()
            # A new chunk starts wherever the texts so far pass a multiple of its size.
            chunk = np.cumsum([len(t or "") for t in texts]) // CHUNK_BYTES
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk)) + 1):
                rows = pd.DataFrame(aligner.align([texts[k] for k in at]), columns=["n_a", "n_b", "n_groups", "groups", "links"])
                rows.insert(0, "doc_id", ids.iloc[at].array)
                yield rows

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(align, STAGED_SCHEMA)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``: how many links of all documents join the two ids."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            own, n = np.unique(np.frombuffer(b"".join(batch["links"]), "<u4"), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, at, np.concatenate([counts, n]))
            counts = sums
        yield pd.DataFrame({"pair": pairs.astype(np.int64), "n": counts})

    return aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def count_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """The columns of ``aligned``, with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links whose pair is the most frequent one of its id of B (which has ``size_b`` ids),
    ties included, and ``count_sum`` adds up the pairs' counts over all links.
    """
    counted = count_pairs(aligned).toPandas().sort_values("pair")
    pairs, counts = counted["pair"].to_numpy(np.uint32), counted["n"].to_numpy(np.int64)
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[pairs % size_b]))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, counts, best = shared.value
        for batch in batches:
            at = np.searchsorted(pairs, np.frombuffer(b"".join(batch["links"]), "<u4"))
            ends = np.cumsum([0] + [len(x) // 4 for x in batch["links"]])
            sums, bests = (np.append(0, np.cumsum(x[at]))[ends] for x in (counts, best))
            yield batch.drop(columns="links").assign(n_links=np.diff(ends), n_best=np.diff(bests), count_sum=np.diff(sums))

    return aligned.mapInPandas(digest, DIGEST_SCHEMA)


def run_token_alignment(spark: SparkSession, tables_dir: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """Align two public tokenizers over all documents; links are written to the cluster's shared folder."""
    first, second = (read_file(spark, f"file://{os.environ['TOKENIZER_DIR']}/{name}") for name in (a, b))
    folder = f"{new_workspace(spark, 'token-alignment')}/aligned"
    aligned = align_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.withColumn("groups", digest).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(STAGED_SCHEMA).parquet(folder)
    return count_links(stored, len(PieceTokenizer(second).bytes_of)).withColumnRenamed("groups", "groups_sha256")
