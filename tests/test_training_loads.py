"""Training-table loads over several days: only new claims, own quotas, and runs that stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimspark.plans import training, training_loads
from claimspark.plans.training_loads import KEY, TrainingStore, claims_by_load_day, load_claims
from claimspark.sources.tables import ClaimTables
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return ClaimTables(spark, sf_mid)


@pytest.fixture(scope="module")
def claims(tables):
    """Claims of two load days, many of the first and fewer of the second."""
    by_day = claims_by_load_day(tables.final_rulings)
    first = F.col("load_day") <= F.lit(dt.date(2025, 1, 10))
    return by_day.withColumn("load_day", F.when(first, F.lit(dt.date(2025, 1, 10))).otherwise(F.lit(dt.date(2025, 1, 31)))).persist()


@pytest.fixture(scope="module")
def loaded(spark, tables, claims):
    """A store loaded day by day, and its rows after the first day."""
    store = TrainingStore(spark, tempfile.mkdtemp(prefix="loads-"), "loads_test")
    first = load_claims(tables, store, claims.where("load_day = '2025-01-10'"))
    after_first = {name: spark_rows(t.read()) for name, t in store.tables.items()}
    second = load_claims(tables, store, claims)
    return store, after_first, {(str(r[0]), r[1]): r[2:] for r in first.union(second.where("load_day > '2025-01-10'")).collect()}


def test_a_later_day_adds_rows_of_its_own_claims_only(loaded, claims):
    store, after_first, counts = loaded
    second_day = {r[0] for r in claims.where("load_day = '2025-01-31'").select(KEY).collect()}
    for name, table in store.tables.items():
        added = spark_rows(table.read()) - after_first[name]
        assert not after_first[name] - spark_rows(table.read())
        assert added and {row[0] for row in added} <= second_day
        assert {row[-1] for row in added} == {row[-2] for row in added} == {dt.date(2025, 1, 31)}
        assert counts[("2025-01-31", name)] == (sum(added.values()), len({row[0] for row in added}))


def test_days_loaded_at_once_equal_days_loaded_one_by_one(spark, tables, claims, loaded):
    store = TrainingStore(spark, tempfile.mkdtemp(prefix="loads-"))
    load_claims(tables, store, claims)
    for name, table in store.tables.items():
        assert spark_rows(table.read()) == spark_rows(loaded[0].tables[name].read())
    again = load_claims(tables, store, claims)
    assert again.count() == 8 and again.where("rows_appended <> 0 or claims_appended <> 0").isEmpty()


def test_quotas_are_counted_within_each_run(tables, claims):
    """Sizes of the arm table per day, from the same rules applied to that day's claims alone."""
    for day in ("2025-01-10", "2025-01-31"):
        own = claims.where(F.col("load_day") == F.lit(day).cast("date"))
        both = training.TrainingInputs(tables, runs=claims)
        alone = training.TrainingInputs(tables, cohort=training.features.common_training_claims(tables, new=own))
        quotas = both.quotas.where(F.col("load_day") == F.lit(day).cast("date")).where("quota > 0")
        assert spark_rows(quotas.select("buwi_fg", "site", "quota")) == spark_rows(alone.quotas.where("quota > 0").select("buwi_fg", "site", "quota"))


def test_a_stopped_run_is_begun_again(spark, tables, claims, loaded):
    store = TrainingStore(spark, tempfile.mkdtemp(prefix="loads-"))
    load_claims(tables, store, claims, only="spine")
    assert store.tables["spine"].read().count() and store.taken.read().isEmpty()
    load_claims(tables, store, claims)
    for name, table in store.tables.items():
        assert spark_rows(table.read()) == spark_rows(loaded[0].tables[name].read())


def test_claims_without_rows_are_remembered_and_tables_have_names(spark, loaded, claims):
    assert spark.table("loads_test.training_claims").count() == claims.count()
    assert spark.table("loads_test.training_gate").select(KEY).distinct().count() < claims.count()


def test_single_load_reports_every_table(spark, sf_small):
    store = TrainingStore(spark, os.path.join(tempfile.mkdtemp(prefix="loads-"), "t"))
    tables = ClaimTables(spark, sf_small)
    first = {r[0]: r[1] for r in training_loads.training_tables_load(tables, store).collect()}
    assert first["gate"] == training.TrainingInputs(tables).gate_set.count()
    assert {tuple(r[1:]) for r in training_loads.training_tables_load(tables, store).collect()} == {(0, 0)}
    assert training_loads.training_tables_load(tables, store, cutoff="2030-01-01").count() == 4
