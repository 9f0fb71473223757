"""Compressed files of token ids: static range asymmetric numeral systems in independent blocks.

A token file is a folder with two Parquet tables:

* ``frequencies``: how often each id occurs, scaled to a sum of 2**20. All blocks share it.
* ``blocks``: runs of whole documents in ascending order of ``doc_id``. A block's ids are coded in
  interleaved lanes, each with its own coder state, so that numpy handles one id of every lane at a
  time. Every so many rows a checkpoint keeps the lanes' states, the place in the code and a CRC-32
  of the ids up to the next checkpoint: each part can be decoded and checked by itself.

Coding runs backwards and decoding forwards, as these coders need.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimspark.llm.library_tokens import read_file, tokenizer_of
from claimspark.settings import new_workspace

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)  # lane states stay at or above this
MAX_LANES = 1024
ROWS_PER_CHECKPOINT = 256
BLOCK_TOKENS = 1 << 20
END_ID = 1

STAGED_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<int>, n_tokens long, ids binary, found array<int>, counts array<long>"
BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<long>, lengths array<int>, n_tokens long, lanes int, code binary, "
    "checkpoints array<struct<row:int,word:int,states:binary,crc32:long>>"
)


class Coder:
    """Codes arrays of ids by one frequency table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray) -> None:
        self.symbols = ids.astype("<u4")
        size = int(ids.max()) + 1 if len(ids) else 1
        self.frequency = np.zeros(size, np.uint64)
        self.frequency[ids] = frequencies
        self.below = np.cumsum(self.frequency) - self.frequency
        self.symbol_at = np.repeat(np.arange(size, dtype="<u4"), self.frequency.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[int, bytes, list[tuple[int, int, bytes, int]]]:
        """Number of lanes, code, and checkpoints as (row, word, states, CRC-32 of the ids up to the next)."""
        lanes = max(1, min(MAX_LANES, len(ids) // 64))
        states = np.full(lanes, LOWEST, np.uint64)
        rows = -(-len(ids) // lanes)
        words: list[np.ndarray] = []
        marks, written = [], 0
        for row in range(rows - 1, -1, -1):
            own = ids[row * lanes : (row + 1) * lanes]
            frequency, x = self.frequency[own], states[: len(own)]
            full = x >= frequency << np.uint64(63 - SCALE_BITS)
            if full.any():
                words.append(x[full].astype("<u4"))
                written += len(words[-1])
                x = np.where(full, x >> np.uint64(32), x)
            quotient, rest = np.divmod(x, frequency)
            states[: len(own)] = (quotient << np.uint64(SCALE_BITS)) + rest + self.below[own]
            if row % ROWS_PER_CHECKPOINT == 0:
                part = ids[row * lanes : (row + ROWS_PER_CHECKPOINT) * lanes]
                marks.append((row, written, states.astype("<u8").tobytes(), zlib.crc32(part.astype("<u4").tobytes())))
        code = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
        return lanes, code.tobytes(), [(row, written - at, states, crc) for row, at, states, crc in reversed(marks)]

    def decode_part(self, code: bytes, lanes: int, n_tokens: int, checkpoint: tuple[int, int, bytes, int]) -> np.ndarray:
        """Ids from one checkpoint up to the next, checked against its CRC-32."""
        row, word, states, crc = checkpoint
        words, x = np.frombuffer(code, "<u4"), np.frombuffer(states, "<u8").astype(np.uint64)
        mask, bits = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        out = np.empty(max(0, min(ROWS_PER_CHECKPOINT * lanes, n_tokens - row * lanes)), "<u4")
        for start in range(0, len(out), lanes):
            n = min(lanes, len(out) - start)
            slot = x[:n] & mask
            own = self.symbol_at[slot]
            out[start : start + n] = own
            now = self.frequency[own] * (x[:n] >> bits) + slot - self.below[own]
            low = np.flatnonzero(now < LOWEST)
            if word + len(low) > len(words):
                break  # only damaged code runs out of words; the checksum below tells
            now[low] = now[low] << np.uint64(32) | words[word : word + len(low)]
            word += len(low)
            x[:n] = now
        if zlib.crc32(out.tobytes()) != crc:
            raise ValueError(f"token block is damaged after row {row}")
        return out

    def decode(self, code: bytes, lanes: int, n_tokens: int, checkpoints: list) -> np.ndarray:
        parts = [self.decode_part(code, lanes, n_tokens, (c["row"], c["word"], c["states"], c["crc32"])) for c in checkpoints]
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**SCALE_BITS with no zero."""
    total = 1 << SCALE_BITS
    if len(counts) > total // 2:
        raise ValueError(f"{len(counts)} distinct ids are too many for frequencies of {SCALE_BITS} bits")
    scaled = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    # Rounding leaves a few slots over or short; the most frequent ids take the difference.
    while difference := total - scaled.sum():
        at = np.argsort(-scaled, kind="stable")
        step = np.clip(difference, -(scaled[at] // 2), difference if difference > 0 else 0)
        step[np.cumsum(np.abs(step)) > abs(difference)] = 0
        scaled[at] += step if step.any() else np.where(np.arange(len(at)) == 0, np.sign(difference), 0)
    return scaled


def _staged_blocks(docs: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """Uncompressed blocks: documents in order, tokenized, with the end id after each; and the distinct
    ids ``found`` in each block with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file)

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part, block = tokenizer_of(shared.value), TaskContext.get().partitionId(), 0
        end, doc_ids, pieces, size = np.array([END_ID], "<u4"), [], [], 0

        def packed() -> pd.DataFrame:
            ids = np.concatenate(pieces)
            counts = np.bincount(ids)
            found = np.flatnonzero(counts)
            row = (part, block, doc_ids, [len(p) for p in pieces], len(ids), ids.tobytes(), found, counts[found])
            return pd.DataFrame([row], columns=["part", "block", "doc_ids", "lengths", "n_tokens", "ids", "found", "counts"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                pieces.append(np.concatenate([tokenizer.encode(text), end]))
                size += len(pieces[-1])
                if size >= BLOCK_TOKENS:
                    yield packed()
                    block, doc_ids, pieces, size = block + 1, [], [], 0
        if pieces:
            yield packed()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Equal ids are put in the order of their texts, so that a repeated task gives the same block.
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.mapInPandas(tokenize, STAGED_SCHEMA)


def write_token_file(docs: DataFrame, tokenizer_file: bytes, folder: str, staging: str) -> None:
    """Encode the whole texts of ``docs`` and write them to ``folder``, a new folder.

    ``staging`` is a new folder in a shared store for the ids before compression. Null texts are
    empty and hold the end id only; null and repeated doc_ids are kept, nulls first; other columns are
    ignored. The frequency table has one row per distinct id, so it is bounded by the vocabulary.
    """
    spark = docs.sparkSession
    _staged_blocks(docs, tokenizer_file).write.option("compression", "zstd").parquet(staging)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staging)
    per_block = staged.select(F.inline(F.arrays_zip(F.col("found").alias("id"), F.col("counts").alias("n"))))
    counts = per_block.groupBy(F.col("id").cast("long").alias("id")).agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    if len(counts):
        counts["frequency"] = scaled_frequencies(counts["n"].to_numpy())
    else:
        counts["frequency"] = counts["n"]
    spark.createDataFrame(counts[["id", "frequency"]], "id long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast((counts["id"].to_numpy(), counts["frequency"].to_numpy()))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(*table.value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                lanes, code, marks = coder.encode(np.frombuffer(row.ids, "<u4"))
                marks = [dict(zip(("row", "word", "states", "crc32"), m)) for m in marks]
                out = (row.part, row.block, row.doc_ids, row.lengths, row.n_tokens, lanes, code, marks)
                yield pd.DataFrame([out], columns=["part", "block", "doc_ids", "lengths", "n_tokens", "lanes", "code", "checkpoints"])

    staged.drop("found", "counts").mapInPandas(compress, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


def _read(spark: SparkSession, folder: str, schema: str, row_of: Callable[[np.ndarray], tuple]) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` and what ``row_of`` makes of its ids."""
    table = spark.read.parquet(f"{folder}/frequencies").toPandas()
    shared = spark.sparkContext.broadcast((table["id"].to_numpy(), table["frequency"].to_numpy()))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(*shared.value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = coder.decode(row.code, row.lanes, row.n_tokens, row.checkpoints)
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                made = [row_of(ids[a:b]) for a, b in zip(starts, ends)]
                out = pd.DataFrame(made, columns=names)
                out.insert(0, "in_block", starts)
                out.insert(0, "doc_id", pd.array(row.doc_ids, "Int64"))
                out.insert(0, "block", row.block)
                out.insert(0, "part", row.part)
                yield out

    names = [c.split()[0] for c in schema.split(", ")]
    documents = blocks.mapInPandas(decode, f"part int, block int, doc_id long, in_block long, {schema}")
    # Ids before each block: sums over parts (as many as there were write tasks), then within a part.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn("before_part", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", before.alias("before_block")).join(parts, "part")
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before_part") + F.col("before_block") + F.col("in_block")).alias("start"), *names
    )


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a token file: ``doc_id``, ``start`` (ids before it) and ``ids``."""
    return _read(spark, folder, "ids array<long>", lambda ids: (ids.astype(np.int64),))


def digest_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, from the decoded ids."""
    return _read(spark, folder, "n_tokens long, ids_crc32 long", lambda ids: (len(ids), zlib.crc32(ids.tobytes())))


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write all documents to a token file in the cluster's shared folder and read it back."""
    content = read_file(spark, f"file://{os.environ['TOKENIZER_DIR']}/{tokenizer}")
    base = new_workspace(spark, "token-files")
    write_token_file(spark.read.parquet(f"{tables_dir}/documents.parquet"), content, f"{base}/tokens", f"{base}/staging")
    return digest_token_file(spark, f"{base}/tokens")
