"""Cleaning and feature jobs against their reference SQL, on the mid-size and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimspark.operators import cleaning
from claimspark.plans import features as fx
from claimspark.plans import features_sql as sql
from claimspark.settings import apply_session_settings
from claimspark.sources.tables import ClaimTables


def test_feature_plan_has_no_python_or_cartesian_step(spark, sf_mid):
    plan = fx.claim_features_grading(ClaimTables(spark, sf_mid))._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_diagnoses_are_distinct_before_they_meet_the_cohort(spark, sf_mid):
    """With no side small enough to broadcast, a claim with very many rows must not be joined row by row."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fx.claim_features_training(ClaimTables(spark, sf_mid))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if "Relation" in line and "bojeong_sangbyeong_cd" in line)
    # Going up from the scan, the first step that moves rows is the one that makes them distinct.
    depth, steps = lines[scan].index("Relation"), []
    for line in reversed(lines[:scan]):
        at = len(line) - len(line.lstrip(" :+-"))
        if at < depth:
            depth = at
            steps.append(line.strip(" :+-").split(" ")[0])
    assert next(s for s in steps if s in ("Aggregate", "Join")) == "Aggregate"


@pytest.mark.parametrize("job", [fx.run_diagnosis_lists, fx.run_claim_feature_snapshot])
def test_diagnoses_are_not_multiplied_by_their_lists(spark, sf_mid, job):
    """A row must not cross the network once per list that it adds to."""
    assert "Generate" not in job(spark, sf_mid)._jdf.queryExecution().optimizedPlan().toString()


def test_training_claims_are_found_once(spark, sf_mid):
    """Seven tables are restricted to the training claims; none of them may work these out again from the rulings."""
    plan = fx.claim_features_training(ClaimTables(spark, sf_mid))._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "grade_sanjeng_fg" not in plan


def test_common_keys_need_one_aggregation(spark):
    """A chain of joins would sort every table in the same task."""
    frames = [spark.createDataFrame([(k,) for k in keys], "wonbu_no string") for keys in (["a", "b", "b", None], ["b", "a", None], ["b", "c", "b", None])]
    common = cleaning.common_keys(frames)
    assert [r.wonbu_no for r in common.collect()] == ["b"]
    assert "Join" not in common._jdf.queryExecution().optimizedPlan().toString()


def test_shuffled_rows_are_spread_by_their_size(spark):
    """More rows must make more tasks, not larger ones, whatever number of shuffle partitions is set."""
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "1")
    apply_session_settings(own)
    assert own.range(3_000_000).select(F.xxhash64("id").alias("key")).repartition("key").rdd.getNumPartitions() > 1


def test_tables_are_read_in_small_pieces(spark, tmp_path):
    """A task that makes rows distinct holds its whole piece of the table, so pieces must not grow with the table."""
    own = spark.newSession()
    own.conf.set("spark.sql.files.minPartitionNum", "1")
    apply_session_settings(own)
    own.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("key")).write.parquet(str(tmp_path / "keys"))
    assert own.read.parquet(str(tmp_path / "keys")).rdd.getNumPartitions() > 1
