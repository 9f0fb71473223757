"""Near duplicates by MinHash with tensored banding.

Documents are sets of word shingles; two are linked if their sets' Jaccard similarity reaches a
threshold. Instead of hashing every table's key from minhashes of its own, two small collections of
bands are computed, and each table takes one band of either: ``BANDS ** 2`` tables from
``2 * BANDS`` bands. Two documents at similarity s share a table with probability
``(1 - (1 - s**ROWS)**BANDS) ** 2``, which is 0.9998 at 0.8.

Exact copies are folded into one node first. In each table a bucket's members are compared with its
smallest member only, which joins most of a group without forming its pairs. Members of a bucket that
are still apart after that are compared with each other, so no link between components is missed.
Before sets are compared, a 512-bit sketch bounds their difference from below, which rules out most
pairs and never a true link. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimspark.llm.components import connected_components
from claimspark.llm.shingle_sets import PLACES, confirmed, digest_of, may_link, shingle_sets, shingles, sketch_of
from claimspark.llm.word_hashes import mixed, word_hashes
from claimspark.settings import materialize

BANDS = 9
ROWS = 2

_FACTORS = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _bands(own: np.ndarray) -> np.ndarray:
    """Hashes of all bands of both collections."""
    minima = np.min(own * _FACTORS[:, None], axis=1) if len(own) < 4096 else np.array([np.min(own * f) for f in _FACTORS])
    return mixed(minima.reshape(-1, ROWS) * PLACES[:ROWS]).sum(axis=1, dtype=np.uint64).view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: ``id``, ``text_hash``, ``digest`` of its words, ``n_shingles``, ``bands`` and ``sketch``."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words in word_hashes(batch["text"]):
                own = shingles(words, size)
                rows.append((digest_of(words), len(own), _bands(own) if len(own) else None, sketch_of(own) if len(own) else None))
            out = pd.DataFrame(rows, columns=["digest", "n_shingles", "bands", "sketch"])
            out.insert(0, "text_hash", batch["text_hash"])
            out.insert(0, "id", batch["id"].astype("Int64"))
            yield out

    schema = "id long, text_hash long, digest binary, n_shingles long, bands array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text").mapInPandas(sign, schema)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` tells whether it is
    the row's own. Null and blank texts have no shingles and no links. Rows with a null ``doc_id`` are
    kept and have no component. Repeated rows give repeated results; rows that share a ``doc_id``
    but not the text are linked by either text. Other columns are ignored.
    """
    signed = materialize(_signatures(docs, shingle_words))
    worded = signed.where("n_shingles > 0 and id is not null")
    # One node for each distinct sequence of words, named by its smallest id.
    nodes = materialize(
        worded.groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    first, second = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    keys = F.flatten(F.transform(first, lambda a, i: F.transform(second, lambda b, j: F.xxhash64(i * BANDS + j, a, b))))
    bucket = Window.partitionBy("key")
    members = materialize(
        nodes.select("id", F.explode(keys).alias("key"))
        .withColumn("head", F.min("id").over(bucket))
        .withColumn("tail", F.max("id").over(bucket))
        .where("head <> tail")
        .drop("tail")
    )
    sketches = nodes.select("id", F.struct("n_shingles", "sketch").alias("sketch"))
    sets = materialize(shingle_sets(docs, members.select("id").distinct(), shingle_words))

    def with_sketches(pairs: DataFrame) -> DataFrame:
        return pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")

    stars = members.where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    links = materialize(confirmed(with_sketches(stars).where(may_link("left", "right", percent)).select("a", "b"), sets, percent))
    groups = connected_components(links)
    # Members of one bucket that the first links left in different components.
    labels = groups.select("id", F.col("component").alias("label"))
    placed = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed_buckets = Window.partitionBy("key")
    apart = materialize(
        placed.withColumn("low", F.min("label").over(mixed_buckets))
        .withColumn("high", F.max("label").over(mixed_buckets))
        .where("low <> high")
        .join(sketches, "id")
        .select("key", "id", "label", "low", "sketch")
    )
    left = apart.where("label <> low").select("key", F.col("id").alias("a"), F.col("label").alias("label_a"), F.col("sketch").alias("left"))
    right = apart.select("key", F.col("id").alias("b"), F.col("label").alias("label_b"), F.col("low").alias("low_b"), F.col("sketch").alias("right"))
    once = (F.col("label_b") == F.col("low_b")) | (F.col("a") < F.col("b"))
    across = left.join(right, "key").where((F.col("label_a") != F.col("label_b")) & once & may_link("left", "right", percent))
    more = materialize(confirmed(across.select("a", "b").distinct(), sets, percent))
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    component = groups.select("id", "component").union(nodes.select("id", "id")).groupBy("id").agg(F.min("component").alias("component_id"))
    classes = nodes.select("digest", "id").join(component, "id").select("digest", "component_id")
    linked = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("id"))
    return signed.join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), "text_hash", "n_shingles", linked.alias("component_id"), F.coalesce(linked == F.col("id"), F.lit(True)).alias("kept")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates, with their own columns.

    Rows that repeat both ``doc_id`` and text all stay. Of a ``doc_id`` with several texts only those go
    that another document has.
    """
    dropped = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"), "text_hash").distinct()
    same = (docs["doc_id"].cast("long") == dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4).drop("text_hash")
