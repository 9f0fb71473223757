"""Exact join of documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Similar sets differ in few elements, so if all possible shingles are dealt to enough segments, two similar
sets must agree in some of them. The number of segments depends on the size of a set: sizes form bands,
and a set is filed under its own band and also searches the band below, where its smaller partners are.

* A set files the part of itself that falls into each segment, as one hash. In the first few segments
  it also files each part with one element left out, which finds parts that differ by one element.
* A search may leave out as many segments as its size leaves to spare. Agreement with one element of
  difference counts as a further segment. The segments left out are those whose parts are the most
  frequent of all (common passages, or no element at all), so they cost no comparisons.

What is found is a superset of the similar pairs, for certain and not just likely. Exact copies are folded
into one set first. Members of a bucket are compared with its first member, which joins most of a group
without forming its pairs, and then only with members that are still in another group. Sizes and
sketches rule out most pairs, and the others are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimspark.llm.components import connected_components
from claimspark.llm.shingle_sets import confirmed, digest_of, may_link, shingle_sets, shingles, sketch_of
from claimspark.llm.word_hashes import mixed, word_hashes
from claimspark.settings import materialize

# Segments in which parts with one element left out are filed as well.
SOFT_SEGMENTS = 2

SET_SCHEMA = "id long, digest binary, n_shingles long, sketch array<long>, own_spare int, below_spare int"
KEY_SCHEMA = "id long, digest binary, keys array<long>, ends array<int>"


def differences(a: int, b: int, percent: int) -> int:
    """In how many elements two sets of these sizes may differ at a similarity of ``percent``."""
    return (100 - percent) * (a + b) // (100 + percent)


@lru_cache(maxsize=8)
def _first_sizes(percent: int) -> np.ndarray:
    """The smallest size of each band. Similar sets lie in the same band or in neighbouring ones."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 10_000 // percent**2 + 1)
    return np.array(sizes)


class Band:
    """How sets of one range of sizes are cut into segments."""

    def __init__(self, number: int, percent: int) -> None:
        self.largest = int(_first_sizes(percent)[number + 1]) - 1
        self.segments = differences(self.largest, self.largest * 100 // percent, percent) + 1
        self.soft = min(SOFT_SEGMENTS, self.segments)
        self._edges = np.array([(i << 64) // self.segments for i in range(self.segments)], np.uint64)
        self._salts = mixed((np.uint64(number) << np.uint64(40)) + np.arange(self.segments, dtype=np.uint64))

    def spare(self, size: int, percent: int) -> int:
        """How many segments a set of ``size`` may leave out when it searches this band."""
        return self.segments + self.soft - 1 - differences(size, min(size, self.largest), percent)

    def keys(self, own: np.ndarray) -> list[np.ndarray]:
        """Hashes of the part in each segment; then, per soft segment, of its part without each of its elements."""
        bounds = np.append(np.searchsorted(own, self._edges), len(own))
        values = mixed(own)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        parts = sums[bounds[1:]] - sums[bounds[:-1]] + self._salts
        cut = [mixed(parts[i] - values[bounds[i] : bounds[i + 1]]) for i in range(self.soft)]
        return [mixed(parts), *cut, *[own[:0]] * (SOFT_SEGMENTS - self.soft)]


@lru_cache(maxsize=256)
def _band(number: int, percent: int) -> Band:
    return Band(number, percent)


def _bands(size: int, percent: int) -> tuple[Band, Band | None]:
    """The band of a set, and the one below if similar sets may lie there."""
    number = int(np.searchsorted(_first_sizes(percent), size, "right")) - 1
    below = _band(number - 1, percent) if number else None
    return _band(number, percent), below if below and 100 * below.largest >= percent * size else None


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: ``id``, ``digest`` of its words, ``n_shingles``, ``sketch``, and what it may leave out of each band."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words in word_hashes(batch["text"]):
                own, sketch, spares = shingles(words, size), None, [0, 0]
                if len(own):
                    sketch, spares = sketch_of(own), [b.spare(len(own), percent) if b else 0 for b in _bands(len(own), percent)]
                rows.append((digest_of(words), len(own), sketch, *spares))
            out = pd.DataFrame(rows, columns=["digest", "n_shingles", "sketch", "own_spare", "below_spare"])
            out.insert(0, "id", batch["id"].astype("Int64"))
            yield out

    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInPandas(build, SET_SCHEMA)


def _keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row with words and an id: all hashes it files or searches, in blocks that end at ``ends``.

    First come its parts in its own band, then those in the band below; then, segment by segment, the parts
    without one element, again for its own band and for the one below.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = [np.zeros(0, np.uint64)] * (1 + SOFT_SEGMENTS)
        for batch in batches:
            rows = []
            for i, words in zip(batch["id"], word_hashes(batch["text"])):
                own = shingles(words, size)
                if len(own):
                    here, below = (b.keys(own) if b else none for b in _bands(len(own), percent))
                    blocks = [here[0], below[0], *here[1:], *below[1:]]
                    rows.append((i, digest_of(words), np.concatenate(blocks).view(np.int64), np.cumsum([len(x) for x in blocks])))
            yield pd.DataFrame(rows, columns=["id", "digest", "keys", "ends"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text").mapInPandas(build, KEY_SCHEMA)


def _buckets(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (one per set) by the hash of a part, where at least two sets meet.

    ``files`` tells rows that can be found from those that only search; ``cut`` marks parts with an
    element left out; ``whole`` and ``parts`` count what can be found under the key, of either kind, and
    ``whole_head`` and ``parts_head`` are the smallest ids among it.
    """
    block = "+".join(f"int(at >= ends[{i}])" for i in range(1 + 2 * SOFT_SEGMENTS))
    segment = f"case block when 0 then at when 1 then at - ends[0] else (block - 2) % {SOFT_SEGMENTS} end"
    files = f"block = 0 or block between 2 and {1 + SOFT_SEGMENTS}"
    rows = keys.select("id", "ends", F.posexplode("keys").alias("at", "key")).withColumn("block", F.expr(block))
    # Segment and marks share one number, as most rows are only shuffled to be dropped.
    rows = rows.select("id", "key", F.expr(f"4 * ({segment}) + 2 * int({files}) + int(block > 1)").alias("place"))
    bucket = Window.partitionBy("key")
    whole, parts = F.when(F.expr("place % 4 = 2"), F.col("id")), F.when(F.expr("place % 4 = 3"), F.col("id"))
    return (
        rows.withColumns({"low": F.min("id").over(bucket), "high": F.max("id").over(bucket)})
        .where("low <> high")
        .withColumns({
            "whole": F.count(whole).over(bucket), "parts": F.count(parts).over(bucket),
            "whole_head": F.min(whole).over(bucket), "parts_head": F.min(parts).over(bucket),
        })
        .where("whole + parts > 0")
        .selectExpr("id", "key", "place div 4 as segment", "place % 4 >= 2 as files", "place % 2 = 1 as cut", "whole", "parts", "whole_head", "parts_head")
    )


def _searches(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """What each set must look up: ``id``, ``key``, ``cut`` (which kind of part) and the bucket's ``head``.

    Each set leaves out the costliest units it can spare. A unit is a segment, or for the first segments
    also the agreement but for one element, which can only be kept together with the segment itself.
    """
    others = F.col("whole") - F.expr("int(files and not cut)")
    segments = buckets.groupBy("id", "files", "segment").agg(
        F.coalesce(F.max(F.when(~F.col("cut"), others)), F.lit(0)).alias("equal"),
        F.sum(F.when(F.col("cut"), F.col("whole")).otherwise(F.col("parts"))).alias("nearly"),
    )
    equal, nearly = "struct(0 as level, equal as cost)", "struct(1 as level, equal + nearly as cost)"
    unit = F.explode(F.expr(f"if(segment < {SOFT_SEGMENTS}, array({equal}, {nearly}), array({equal}))"))
    units = segments.select("id", "files", "segment", unit.alias("unit")).where("unit.cost > 0")
    costliest = Window.partitionBy("id", "files").orderBy(F.desc("unit.cost"), F.desc("unit.level"), "segment")
    kept = (
        units.withColumn("place", F.row_number().over(costliest))
        .join(sets.select("id", "own_spare", "below_spare"), "id")
        .where("place > if(files, own_spare, below_spare)")
        .select("id", "files", "segment", "unit.level")
    )
    found = buckets.join(kept, ["id", "files", "segment"])
    looked_up = [
        found.where("level = 0 and not cut").select("id", "key", F.lit(False).alias("cut"), F.col("whole_head").alias("head")),
        found.where("level = 1 and not cut").select("id", "key", F.lit(True).alias("cut"), F.col("parts_head").alias("head")),
        found.where("level = 1 and cut").select("id", "key", F.lit(False).alias("cut"), F.col("whole_head").alias("head")),
    ]
    return looked_up[0].union(looked_up[1]).union(looked_up[2]).where("head is not null")


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents are linked if their sets of shingles have a similarity of at least ``percent``; texts
    of fewer words than a shingle are one shingle. Null and blank texts have none and are linked with
    nothing. Rows with a null ``doc_id`` have no component. Repeated rows give repeated results; rows that
    share a ``doc_id`` but not the text are linked by either text. Other columns are ignored.
    """
    signed = materialize(_sets(docs, shingle_words, percent))
    nodes = materialize(
        signed.where("n_shingles > 0 and id is not null").groupBy("digest")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "sketch", "own_spare", "below_spare")))
    )
    folded = _keys(docs, shingle_words, percent).groupBy("digest").agg(F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("ends").alias("ends"))
    buckets = materialize(_buckets(folded))
    searches = materialize(_searches(buckets, nodes))
    sketches = nodes.select("id", F.struct("n_shingles", "sketch").alias("sketch"))

    def similar(pairs: DataFrame) -> DataFrame:
        near = materialize(pairs.where(may_link("left", "right", percent)).select("a", "b").distinct())
        ids = near.select(F.col("a").alias("id")).union(near.select("b")).distinct()
        return materialize(confirmed(near, materialize(shingle_sets(docs, ids, shingle_words)), percent))

    heads = searches.where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    links = similar(heads.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b"))
    groups = connected_components(links)
    # Sets that meet in a bucket and are still in different groups.
    labels = groups.select("id", F.col("component").alias("label"))
    label = F.coalesce("label", "id").alias("label")
    filed = buckets.where("files").select("id", "key", "cut").join(labels, "id", "left").select("id", "key", "cut", label)
    bounds = filed.groupBy("key", "cut").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    apart = searches.join(labels, "id", "left").select("id", "key", "cut", label).join(bounds, ["key", "cut"]).where("low <> label or high <> label")
    left = apart.join(sketches, "id").select("key", "cut", F.col("id").alias("a"), F.col("label").alias("label_a"), F.col("sketch").alias("left"))
    right = filed.join(sketches, "id").select("key", "cut", F.col("id").alias("b"), F.col("label").alias("label_b"), F.col("sketch").alias("right"))
    smaller = F.struct("right.n_shingles", "b") < F.struct("left.n_shingles", "a")
    more = similar(left.join(right, ["key", "cut"]).where(smaller & (F.col("label_a") != F.col("label_b"))))
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    component = groups.select("id", "component").union(nodes.select("id", "id")).groupBy("id").agg(F.min("component").alias("component_id"))
    classes = nodes.select("digest", "id").join(component, "id").select("digest", "component_id")
    linked = F.when(F.expr("n_shingles > 0 and id is not null"), F.col("component_id")).otherwise(F.col("id"))
    return signed.join(classes, "digest", "left").select(F.col("id").alias("doc_id"), "n_shingles", linked.alias("component_id"))


def run_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles."""
    return jaccard_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
