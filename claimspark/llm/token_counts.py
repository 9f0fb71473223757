"""Token counts with a cache: a text that was counted before is not encoded again.

The cache is a Parquet folder of content digest, tokenizer digest and count. A run joins the digests
of its texts to it, encodes each distinct missing text once, appends the new counts, and reads every
document's count from the cache. A changed tokenizer file has another digest and starts afresh.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.library_tokens import read_file, tokenizer_of
from claimspark.settings import new_workspace

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
MAX_TOKENS = 2048


def normalised(text: Column, drops_spaces: bool) -> Column:
    """Text whose token count equals that of ``text``: if the tokenizer drops white space, runs of
    spaces and line ends count as one space; otherwise only null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, r"[ \n]+", " ")) if drops_spaces else text


def read_cache(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """Counts of one tokenizer, one row per content; empty before the first run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir) if found else spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: bytes, cache_dir: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` and ``n_tokens``; ``cache_dir`` gains the new counts.

    Texts are whole; a null text is empty and has no tokens. Repeated rows give repeated results,
    and other columns are ignored. Two runs at once may both append a text's count, which does no harm.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_of(tokenizer_file)
    version, shared = tokenizer.version, spark.sparkContext.broadcast(tokenizer_file)
    text = normalised(F.col("text"), tokenizer.drops_spaces)
    keyed = docs.select("doc_id", "text", F.sha2(text, 256).alias("content"))
    known = read_cache(spark, cache_dir, version)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer_of(shared.value)
        for batch in batches:
            counts = [len(own.encode(t)) for t in batch["text"]]
            yield pd.DataFrame({"content": batch["content"], "tokenizer": version, "n_tokens": counts})

    missing = keyed.join(known, "content", "left_anti").groupBy("content").agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))
    missing.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return (
        keyed.select("doc_id", n_bytes, "content")
        .join(read_cache(spark, cache_dir, version), "content")
        .select("doc_id", "n_bytes", "n_tokens")
    )


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", cache_dir: str | None = None) -> DataFrame:
    """Token counts of all documents and whether they exceed ``MAX_TOKENS``.

    Without ``cache_dir`` the run starts an empty cache of its own in the cluster's shared folder.
    """
    content = read_file(spark, f"file://{os.environ['TOKENIZER_DIR']}/{tokenizer}")
    cache_dir = cache_dir or f"{new_workspace(spark, 'token-counts')}/cache"
    counted = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), content, cache_dir)
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
