"""Stored tables, table jobs and streaming jobs: reference SQL, reruns and restarts."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.sources.store import RunTable
from claimspark.sources.tables import ClaimTables
from tests.conftest import  spark_rows


def _store(spark):
    schema = schemas.feature_schema([schemas.KEY, "buwi_8", "first_input_ilsi", "last_change_ilsi"])
    return RunTable(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "t"), schema, ("buwi_8",))


def _files(table):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table.rows_path}/run_day=*/commit=*/*.parquet")}


def test_a_run_replaces_only_its_own_day(spark):
    table = _store(spark)
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    table.append(spark.createDataFrame([(f"c{i}", "00", day1, day1) for i in range(10)], table.schema))
    table.append(spark.createDataFrame([("c1", "11", day2, day2), ("c2", "11", day2, day2)], table.schema))
    before = {p: t for p, t in _files(table).items() if "2025-01-01" in p}
    assert before
    # Rerun of day 2 with one claim fewer, and with two results for the other.
    new = spark.createDataFrame([("c1", "00", day2, day2), ("c1", "12", day2, day2)], table.schema)
    table.replace_runs(new, F.col("first_input_ilsi"), day2, day2)
    assert {p: t for p, t in _files(table).items() if "2025-01-01" in p} == before
    got = collections.Counter((r[0], r[1], r[2]) for r in table.read().collect())
    # Each row of the run keeps its own result; the older row takes the disability, not the '00'.
    assert got[("c1", "00", day2)] == 1 and got[("c1", "12", day2)] == 1 and got[("c1", "12", day1)] == 1
    assert got[("c2", "00", day1)] == 1 and sum(got.values()) == 12
    table.replace_runs(new.limit(0), F.col("first_input_ilsi"), day2, day2)
    assert table.read().count() == 10


def test_update_by_key_reaches_all_stored_rows_and_adds_none(spark):
    table = _store(spark)
    day1, day2, day3 = (dt.date(2025, 1, d) for d in (1, 2, 3))
    table.append(spark.createDataFrame([("c1", None, day1, day1), ("c1", "11", day2, day2), ("c2", None, day1, day1)], table.schema))
    updates = spark.createDataFrame([("c1", "12"), ("missing", "99")], "wonbu_no string, buwi_8 string")
    table.update_by_key(updates, ["buwi_8"])
    assert sorted(table.read().select("wonbu_no", "buwi_8").collect()) == [("c1", "12"), ("c1", "12"), ("c2", None)]
    # A later run counts for earlier rows again.
    table.append(spark.createDataFrame([("c1", "13", day3, day3)], table.schema))
    assert {r[0] for r in table.read().where("wonbu_no = 'c1'").select("buwi_8").collect()} == {"13"}


def test_create_twice_keeps_rows(spark):
    table = _store(spark)
    assert table.create_if_missing() and table.read().count() == 0
    table.append(spark.createDataFrame([("k",)], "wonbu_no string"))
    assert not table.create_if_missing() and table.read().count() == 1


def _settled_and_newer(spark, name=None):
    """Three runs and a correction; the claims c0 to c9 are in the first, some also in later ones."""
    table = _store(spark)
    table.name = name
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    for k, day in enumerate(days):
        table.append(spark.createDataFrame([(f"c{i}", f"1{k}", day, day) for i in range(0, 10, k + 1)], table.schema))
    table.update_by_key(spark.createDataFrame([("c4", "99"), ("c5", "98")], "wonbu_no string, buwi_8 string"), ["buwi_8"])
    return table, days


def test_a_write_counts_its_rows_as_it_writes(spark):
    table = _store(spark)
    passes = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            passes.add(len(batch))
            yield batch

    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(f"c{i}", "00", days[i % 3], days[i % 3]) for i in range(100)], table.schema)
    written = table.append(rows.mapInPandas(seen, table.schema))
    assert written.rows == 100 == table.read().count() == passes.value and len(written.pieces) == 3
    assert table.replace_runs(rows.limit(0), F.col("first_input_ilsi"), days[0], days[1]).rows == 0
    assert table.replace_runs(rows.where("first_input_ilsi = DATE'2025-01-03'"), F.col("first_input_ilsi"), days[2], days[2]).rows == table.read().count() == 33


def test_compaction_changes_files_but_no_rows(spark):
    table, days = _settled_and_newer(spark)
    before, old = spark_rows(table.read()), table.pieces()
    assert table.compact() and spark_rows(table.read()) == before
    assert all(p.settled for p in table.pieces()) and len(table.pieces()) <= len(old)
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert not table.compact()
    # A newer run still counts for the earlier rows of its claims, and for no others.
    late = dt.date(2025, 1, 4)
    table.append(spark.createDataFrame([("c4", "13", late, late)], table.schema))
    after = {(r[0], r[1]) for r in table.read().collect()}
    assert {v for c, v in after if c == "c4"} == {"13"} and {v for c, v in after if c == "c5"} == {"98"}
    assert {v for c, v in after if c == "c6"} == {"12"}


def test_a_write_that_stops_leaves_the_old_version(spark, monkeypatch):
    table, days = _settled_and_newer(spark)
    before = spark_rows(table.read())

    def stop(pieces):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, "_publish", stop)
    rows = spark.createDataFrame([("new", "11", d, d) for d in days], table.schema)
    for write in (lambda: table.replace_runs(rows, F.col("first_input_ilsi"), days[0], days[2]), table.compact):
        with pytest.raises(RuntimeError):
            write()
        assert spark_rows(table.read()) == before
    monkeypatch.undo()
    table.replace_runs(rows, F.col("first_input_ilsi"), days[0], days[2])
    assert table.read().select("wonbu_no").distinct().collect() == [("new",)]


def test_a_named_table_is_read_from_the_catalog(spark):
    table, days = _settled_and_newer(spark, "store_test.runs")
    assert spark.table("store_test.runs").count() == table.read().count()
    table.replace_runs(table.read().limit(0), F.col("first_input_ilsi"), days[0], days[0])
    table.compact()
    assert spark_rows(spark.table("store_test.runs").select(*table.schema.names)) == spark_rows(table.read())
