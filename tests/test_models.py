"""Models: claim-level hold-out, saved models that reload the same, accuracy over the majority
label, class probabilities, the margin rule and the combined grade of the nightly job."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from claimspark import schemas
from claimspark.operators import models as ml
from claimspark.plans import follow_up, models
from claimspark.sources.tables import ClaimTables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def run(spark, sf_mid):
    return models.ModelRun(ClaimTables(spark, sf_mid), root=tempfile.mkdtemp(prefix="models-"))


def test_hold_out_is_by_claim(run):
    train, test = models.split(run.rows("spine"))
    assert train.select("wonbu_no").intersect(test.select("wonbu_no")).count() == 0
    share = test.count() / run.rows("spine").count()
    assert 0.1 < share < 0.3


@pytest.mark.parametrize("name", ["gate", "spine", "leg"])
def test_held_out_accuracy_beats_the_majority_label(run, name):
    quality = {r["model"]: r for r in models.evaluate_part_models(run, (name,)).collect()}[name]
    assert quality["rows"] > 0
    assert quality["accuracy"] > quality["majority_rate"]


def test_alarm_part_models_beat_the_majority_label(spark):
    """On the largest tables: the others hold some 20 graded claims a part to measure on."""
    run = models.ModelRun(ClaimTables(spark, os.path.join(data_root(), "sf0.1")), root=tempfile.mkdtemp(prefix="models-"))
    for r in models.evaluate_part_models(run, ("spine_alarm", "arm_alarm", "leg_alarm")).collect():
        assert r["rows"] > 100 and r["accuracy"] > r["majority_rate"], r


def test_saved_gate_model_reloads_and_predicts_the_same(run):
    first = {r["wonbu_no"]: (r["predicted"], round(r["probability"], 9)) for r in run.held_out("gate").collect()}
    reloaded = PipelineModel.load(f"{run.root}/gate")
    again = models.held_out_predictions(reloaded, run.spec("gate"), run.rows("gate"))
    assert {r["wonbu_no"]: (r["predicted"], round(r["probability"], 9)) for r in again.collect()} == first
    labels = {r[0] for r in run.rows("gate").select(schemas.GATE_LABEL).distinct().collect()}
    assert {p for p, _ in first.values()} <= labels


def test_encoded_features_follow_the_roles_of_their_columns(spark):
    rows = spark.createDataFrame([
        (1, 40, "1", "S82, M54", "fell down", "12"), (2, 40, "1", "M54,S82", "down fell", "12"), (3, None, None, None, None, None),
        (4, 40, "1", "S83", "fell down", "99"), (5, 40, "1", "", "", "12"),
    ], "i int, age int, sex string, sangbyeong_cd string, jaehae_wonin string, janghae_grade string")
    columns = ["age", "sex", "sangbyeong_cd", "jaehae_wonin", "janghae_grade"]
    encoded = {r["i"]: r["features"].toArray() for r in ml.encoder(columns).fit(rows).transform(rows).collect()}
    grades = slice(2, 2 + len(ml.GRADES))
    codes = slice(grades.stop, grades.stop + ml.CODE_BUCKETS)
    assert {len(v) for v in encoded.values()} == {codes.stop + ml.TEXT_BUCKETS}
    assert encoded[1][0] == pytest.approx(math.log(41) / 5) and encoded[1][1] == 0 and list(encoded[3][:2]) == [0, 1]
    assert [g for g, on in zip(ml.GRADES, encoded[1][grades]) if on] == ["12"] and not encoded[4][grades].any()
    assert (encoded[1] == encoded[2]).all()  # the order of codes and words doesn't count
    assert encoded[1][codes] @ encoded[1][codes] == pytest.approx(1)
    # One shared value (the category) of three and of two.
    assert encoded[1][codes] @ encoded[4][codes] == pytest.approx(1 / math.sqrt(3 * 2))
    assert not encoded[5][codes.stop:].any()


def test_only_claims_with_one_agreed_grade_skip_the_consultation(spark):
    graded = spark.createDataFrame([
        ("agreed", "12", "12"), ("agreed", "12", "12"), ("none", None, "00"), ("none", "00", "00"),
        ("differs", "12", "00"), ("two opinions", "12", "12"), ("two opinions", "07", "12"), ("invalid", "99", "00"),
    ], "wonbu_no string, janghae_grade string, final_janghae_grade string")
    got = {r[0]: tuple(r)[1:] for r in follow_up.consultation_skip_list(graded).collect()}
    assert got == {
        "agreed": (["12"], ["12"], True), "none": (["00"], ["00"], True), "differs": (["12"], ["00"], False),
        "two opinions": (["07", "12"], ["12"], False), "invalid": (["99"], ["00"], False),
    }


def test_a_model_is_fitted_with_one_partition_per_core(spark, monkeypatch):
    """Each step of the fit gathers all coefficients from each partition, however few rows that holds."""
    pipeline = mock.Mock()
    monkeypatch.setattr(models.ml, "classifier", lambda spec: pipeline)
    models.fit_and_save(models.gate_spec(), spark.range(1000).selectExpr("string(id) AS wonbu_no").repartition(50), "unused")
    assert pipeline.fit.call_args.args[0].rdd.getNumPartitions() == spark.sparkContext.defaultParallelism < 50
