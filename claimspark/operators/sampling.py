"""Stratum counts, proportional quotas and exact stratified sampling without replacement.

Sampling is exact: each stratum gets exactly ``min(quota, pool size)`` rows, chosen as the rows with the
smallest seeded hash. No pool is ranked or sorted. Rows are reduced to a digest and a number of repeats,
a histogram of their hashes shows in which narrow range of hashes a stratum's quota is reached, and only
the few rows in that range are put in order. Whole rows are read again for the chosen digests alone. So a
stratum that holds most of the pool, or a row repeated many times, is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)
# Ranges of hash values in a stratum's histogram: what is put in order is about the pool over this.
_RANGES = 1 << 12


def uniform_hash(seed: int, cols: list[str | Column]) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and some columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(int(_UNIT))).cast("double") / F.lit(_UNIT)


def count_by_stratum(rows: DataFrame, key: str, strata: Column, domain: list[str], name: str = "n",
                     stratum_name: str = "stratum") -> DataFrame:
    """Distinct keys per stratum, one row for every value of ``domain`` (0 when none).

    ``strata`` is an array expression giving the strata of each row; a key counts once under
    each of its strata.
    """
    exploded = (rows.select(key, F.explode(F.array_distinct(strata)).alias(stratum_name))
                .where(F.col(stratum_name).isin(domain)))
    counts = exploded.distinct().groupBy(stratum_name).agg(F.count(F.lit(1)).alias(name))
    spark = rows.sparkSession
    all_strata = spark.createDataFrame([(s,) for s in domain], f"{stratum_name} string")
    return (all_strata.join(counts, stratum_name, "left")
            .select(stratum_name, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


def allocate_quotas(counts: DataFrame, group_cols: list[str], n_col: str, budget_col: str,
                    name: str = "quota") -> DataFrame:
    """Shares each group's budget over its strata in proportion to their counts.

    ``quota = round_half_even(n / sum(n over the group) * budget)``, 0 when the group total is 0.
    """
    total = F.sum(n_col).over(Window.partitionBy(*group_cols))
    share = F.try_divide(F.col(n_col).cast("double"), total.cast("double"))
    quota = F.coalesce(F.bround(share * F.col(budget_col).cast("double"), 0), F.lit(0.0)).cast("bigint")
    return counts.withColumn(name, quota)


def row_copies(pool: DataFrame, strata: list[str], seed: int, hash_cols: list[str] | None = None) -> DataFrame:
    """The rows of ``pool`` in short: ``strata``, a ``digest`` and a random number ``u`` that differs between
    identical rows, of which only the number crosses the network."""
    columns = hash_cols or [c for c in pool.columns if c not in strata]
    counted = pool.groupBy(*strata, row_digest(columns).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    numbered = counted.select(*strata, "digest", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return numbered.select(*strata, "digest", uniform_hash(seed, [*strata, "digest", "copy"]).alias("u"))


def row_digest(columns: list[str]) -> Column:
    """128 bits that stand for the values of ``columns``."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def sample_exact(pool: DataFrame, strata: list[str], quotas: DataFrame, quota_col: str, seed: int,
                 hash_cols: list[str] | None = None) -> DataFrame:
    """From each stratum's pool rows draw exactly ``min(quota, pool size)`` rows without replacement.

    ``quotas`` holds one row per stratum (the ``strata`` columns and ``quota_col``); strata without a quota
    draw nothing. Rows are drawn by a hash of the seed, the stratum and ``hash_cols`` (all pool columns by
    default), so equal seed and input give equal output. Identical pool rows are separate draws. The
    result has the pool's columns.
    """
    columns = pool.columns
    digest = row_digest(hash_cols or [c for c in columns if c not in strata])
    wanted = quotas.select(*strata, F.col(quota_col).alias("quota")).where("quota > 0")
    # Strata without a quota go out with the histogram: a join by stratum would bring whole pools to single tasks.
    copies = row_copies(pool, strata, seed, hash_cols)
    copies = copies.withColumn("range", F.floor(F.col("u") * _RANGES))
    so_far = Window.partitionBy(*strata).orderBy("range")
    # One row per stratum and range: those filled from a stratum's quota, the last of them perhaps in part.
    filled = (copies.groupBy(*strata, "range").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(so_far) - F.col("n"))
              .join(wanted, strata)
              .where("before < quota")
              .select(*strata, "range", F.expr("quota - before").alias("room"), F.expr("n > quota - before").alias("partial")))
    found = copies.join(filled, [*strata, "range"])
    in_order = Window.partitionBy(*strata).orderBy("u", "digest")
    last = found.where("partial").withColumn("place", F.row_number().over(in_order)).where("place <= room")
    drawn = (found.where("not partial").select(*strata, "digest").union(last.select(*strata, "digest"))
             .groupBy(*strata, "digest").agg(F.count(F.lit(1)).alias("times")))
    # Identical rows are the same row so many times.
    whole = (pool.withColumn("digest", digest).join(drawn, [*strata, "digest"])
             .groupBy(*strata, "digest", "times").agg(F.first(F.struct(*[F.col(c) for c in columns])).alias("row")))
    return whole.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time")).select("row.*")
