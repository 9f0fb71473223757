"""Training-corpus pipeline: from raw documents to token ids, in five stages.

Each stage reads what the one before it wrote. Documents that fail the quality rules are dropped,
repeated lines are cut out of the rest, one document of each group of near duplicates stays, documents
that hold benchmark items are dropped, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.byte_bpe import encode_documents, read_default_ranks
from claimspark.llm.decontamination import drop_leaking_documents
from claimspark.llm.line_dedup import remove_repeated_lines
from claimspark.llm.near_duplicates import keep_one_per_group
from claimspark.llm.quality_rules import keep_good_documents
from claimspark.settings import new_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; those with no text left are dropped."""
    cut = remove_repeated_lines(docs).where("removed_windows = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``ids``, the byte-level BPE encoding of each text, checked by decoding it."""
    return encode_documents(docs, read_default_ranks(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the cluster's shared folder."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
