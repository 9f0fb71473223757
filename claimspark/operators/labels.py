"""Labels from rulings: per-part grade pivots and the part grades that feed the final-grade rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark import schemas

KEY = schemas.KEY
ALL_PARTS = [str(p) for p in range(1, 11)]


def pivot_part_grades(keys: DataFrame, parts: DataFrame, key: str = KEY, part_col: str = "buwi_fg",
                      grade_col: str = "janghae_grade", values: list[str] = ALL_PARTS,
                      default: str = schemas.NO_GRADE) -> DataFrame:
    """One column per part holding its grade, ``default`` where none; several grades multiply rows.

    Each key's distinct grades per part are gathered in one grouped pivot (one row per key, a
    handful of grades per cell), then exploded part by part, giving the product of the sets.
    ``keys`` adds keys that have no part rows; they get ``default`` everywhere.
    """
    sets = (parts.where(F.col(part_col).isin(values))
            .groupBy(key).pivot(part_col, values).agg(F.array_sort(F.collect_set(grade_col))))
    all_keys = keys.select(key).unionByName(sets.select(key)).distinct()
    joined = all_keys.join(sets, key, "left")
    for p in values:
        cell = F.col(p) if p in sets.columns else F.lit(None).cast("array<string>")
        filled = F.when(F.size(F.coalesce(cell, F.array())) > 0, cell).otherwise(F.array(F.lit(default)))
        joined = joined.withColumn(f"buwi_{p}", filled)
    out = joined.select(key, *[f"buwi_{p}" for p in values])
    for p in values:
        out = out.withColumn(f"buwi_{p}", F.explode(f"buwi_{p}"))
    return out


def smallest_part_grades(parts: DataFrame, part_values: list[str], key: str = KEY, part_col: str = "buwi_fg",
                         grade_col: str = "janghae_grade", default: str = schemas.NO_GRADE) -> DataFrame:
    """Per key, each listed part's smallest grade other than ``default``, else ``default``.

    One row per key with any part row, whatever its part.
    """
    graded = F.col(grade_col) != F.lit(default)
    aggs = [F.coalesce(F.min(F.when((F.col(part_col) == F.lit(p)) & graded, F.col(grade_col))),
                       F.lit(default)).alias(f"buwi_{p}") for p in part_values]
    return parts.groupBy(key).agg(*aggs)
