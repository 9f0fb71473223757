"""Code tokens of text code lists, and an append-only vocabulary with consecutive ids.

Tokens are the comma-separated pieces of code-list columns with Unicode white space stripped
from both ends. A token is credited to the first column, in a fixed order, whose values yield
it. New tokens get ids counting up from the vocabulary's largest id, in a stated order; the
ids are assigned by a range-partitioned sort and per-partition offsets, so no single task ever
sees all tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.codes import strip_unicode_space
from claimspark.settings import materialize

TOKEN_SEPARATOR = ","


def column_tokens(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct (token, rank, code_column) triples: which columns yield which tokens.

    ``rank`` is the column's position in ``columns``. Values are made distinct per column before
    splitting, so a code list repeated on many rows is split once.
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(c).alias("code_column"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)]))
    values = (rows.select(entries.alias("__e")).select("__e.*")
              .where(F.col("value").isNotNull()).distinct())
    pieces = values.select("rank", "code_column", F.explode(F.split("value", TOKEN_SEPARATOR, -1)).alias("piece"))
    return pieces.select(strip_unicode_space("piece").alias("token"), "rank", "code_column").distinct()


def first_column_tokens(triples: DataFrame) -> DataFrame:
    """One row per token with the first column (lowest rank) that yields it."""
    first = triples.groupBy("token").agg(F.min(F.struct("rank", "code_column")).alias("__f"))
    return first.select("token", F.col("__f.rank").alias("rank"), F.col("__f.code_column").alias("code_column"))


def unseen_tokens(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Tokens with no exactly equal vocabulary token."""
    return tokens.join(vocabulary.select("token"), "token", "left_anti")


def consecutive_ids(df: DataFrame, order_cols: list[str], start: Column, name: str) -> DataFrame:
    """Adds ``name``: ``start``, ``start + 1``, ... in the order of ``order_cols`` (a total order).

    ``start`` must be an expression over a one-row frame joined in beforehand or a literal. The
    rows are range-partitioned and sorted, each row takes its position inside its partition, and
    a small table of partition sizes (one row per partition) turns positions into global ids.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ordered.withColumns({
        "__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()}))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("__pid", "__first", "__offset")), "__pid", "inner")
    position = F.col("__offset") + F.col("__mid") - F.col("__first")
    return joined.withColumn(name, (start + position).cast("bigint")).drop("__pid", "__mid", "__first", "__offset")


def next_id(vocabulary: DataFrame, id_col: str = "token_id") -> DataFrame:
    """One row, ``__start``: the vocabulary's largest id plus one (0 for an empty vocabulary)."""
    return vocabulary.agg((F.coalesce(F.max(id_col), F.lit(-1)) + F.lit(1)).cast("bigint").alias("__start"))


def extend(vocabulary: DataFrame, new_tokens: DataFrame, order_cols: list[str]) -> DataFrame:
    """The vocabulary with ``new_tokens`` appended: old rows unchanged, new ids consecutive.

    Returns ``token``, ``token_id`` and ``added``; ``new_tokens`` must hold no vocabulary token.
    """
    with_start = new_tokens.crossJoin(F.broadcast(next_id(vocabulary)))
    numbered = consecutive_ids(with_start, order_cols, F.col("__start"), "token_id")
    old = vocabulary.select("token", F.col("token_id").cast("bigint"), F.lit(False).alias("added"))
    return old.unionByName(numbered.select("token", "token_id", F.lit(True).alias("added")))
