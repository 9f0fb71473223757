"""Reading the claim tables with their declared schemas, and the change-date scans."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.settings import apply_session_settings


def scan_table(spark: SparkSession, source: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table from a folder of Parquet tables (``<source>/<name>.parquet``).

    The declared schema is imposed instead of inferred, and only the named columns are
    selected so that the Parquet scan reads nothing else.
    """
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{source.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


class ClaimTables:
    """Lazy access to the claim tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, source: str):
        apply_session_settings(spark)
        self.spark = spark
        self.source = source

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.source, name)

    @cached_property
    def claim_master(self) -> DataFrame:
        return self.table("claim_master")

    @cached_property
    def care_records(self) -> DataFrame:
        return self.table("care_records")

    @cached_property
    def physician_opinions(self) -> DataFrame:
        return self.table("physician_opinions")

    @cached_property
    def care_endings(self) -> DataFrame:
        return self.table("care_endings")

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.table("diagnoses")

    @cached_property
    def surgeries(self) -> DataFrame:
        return self.table("surgeries")

    @cached_property
    def exams(self) -> DataFrame:
        return self.table("exams")

    @cached_property
    def braces(self) -> DataFrame:
        return self.table("braces")

    @cached_property
    def final_rulings(self) -> DataFrame:
        return self.table("final_rulings")

    @cached_property
    def part_rulings(self) -> DataFrame:
        return self.table("part_rulings")

    @cached_property
    def grade_codes(self) -> DataFrame:
        return self.table("grade_codes")

    @cached_property
    def code_vocabulary(self) -> DataFrame:
        return self.table("code_vocabulary")


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def scan_changed_on(df: DataFrame, col: str, day: str | _dt.date | Column) -> DataFrame:
    """Rows whose change date equals one day (pushed down to the Parquet scan)."""
    value = day if isinstance(day, Column) else F.lit(as_date(day))
    return df.where(F.col(col) == value)


def scan_changed_since(df: DataFrame, col: str, cutoff: str | _dt.date) -> DataFrame:
    """Rows changed strictly after a cutoff day."""
    return df.where(F.col(col) > F.lit(as_date(cutoff)))


def scan_latest_batch(df: DataFrame, col: str) -> DataFrame:
    """All rows tied at the table's newest change date.

    The newest date is an uncorrelated scalar subquery, so the plan stays one job and the
    value never passes through Python.
    """
    newest = df.agg(F.max(col).alias("__newest"))
    return df.join(F.broadcast(newest), F.col(col) == F.col("__newest"), "left_semi")
