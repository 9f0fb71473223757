"""Grades from rulings and scores: the final-grade rule, the margin rule and alarm-style gating.

The rules are column expressions from :mod:`claimspark.functions.grades`, so they run inside
whole-stage code generation on any frame that carries the part grades. Two fixed stand-in
models (plain expressions over feature columns) make the scoring rules testable and repeatable
without a trained model; the trained models in :mod:`claimspark.plans.models` plug into the
same rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.codes import has_any_item
from claimspark.functions.grades import combine_grades, demote_low_margin
from claimspark.operators import cleaning, labels
from claimspark.plans import features
from claimspark.sources.tables import ClaimTables

KEY = schemas.KEY
PART_COLUMNS = [schemas.part_label(p) for p in schemas.MODELLED_PARTS]


def ruled_part_grades(tables: ClaimTables) -> DataFrame:
    """Per claim with a reconciled part ruling, the smallest real grade of spine, arm and leg."""
    finals = cleaning.clean_final_rulings(tables.final_rulings, tables.grade_codes)
    parts = cleaning.reconcile_part_labels(
        cleaning.clean_part_rulings(tables.part_rulings, tables.grade_codes), finals)
    return labels.smallest_part_grades(parts, schemas.MODELLED_PARTS)


def final_grade_rule(tables: ClaimTables) -> DataFrame:
    """The promotion rule applied to the ruled spine, arm and leg grades of every claim."""
    grades = ruled_part_grades(tables)
    return grades.select(KEY, *PART_COLUMNS, combine_grades(PART_COLUMNS).alias("final_grade"))


def argmax_label(scores: list[tuple[str, Column]]) -> Column:
    """The label with the largest score; ties go to the label listed first (the lowest)."""
    ranked = F.array(*[F.struct((-score).alias("neg"), F.lit(label).alias("label")) for label, score in scores])
    return F.array_min(ranked)["label"]


def fixed_model_scores(rows: DataFrame) -> DataFrame:
    """A fixed, reproducible stand-in for a three-class grade model.

    Scores are small integers from the feature counts: ``00`` from the number of distinct
    diagnoses, ``12`` from the surgery count and ``14`` from the exam count, each plus one.
    Probabilities are the scores over their sum; the label is the largest score.
    """
    scores = [
        ("00", F.col("sangbyeong_nunique") + F.lit(1)),
        ("12", F.coalesce(F.col("suga_cd_count"), F.lit(0.0)) + F.lit(1)),
        ("14", F.coalesce(F.col("exam_cd_count"), F.lit(0.0)) + F.lit(1)),
    ]
    named = rows.select(KEY, *[s.cast("double").alias(f"__s{label}") for label, s in scores])
    total = sum((F.col(f"__s{label}") for label, _ in scores), F.lit(0.0))
    probabilities = F.create_map(*[
        x for label, _ in scores for x in (F.lit(label), F.col(f"__s{label}") / total)])
    predicted = argmax_label([(label, F.col(f"__s{label}")) for label, _ in scores])
    return named.select(KEY, predicted.alias("predicted"), probabilities.alias("probabilities"))


def margin_demotion(scored: DataFrame, label_col: str = "predicted") -> DataFrame:
    """The grading job's margin rule on scored rows: a weak ``14`` becomes ``00``."""
    grade = demote_low_margin(F.col(label_col), F.col("probabilities"), schemas.MARGIN_POSITIVE,
                              schemas.MARGIN_NEGATIVE, schemas.MARGIN)
    return scored.select(KEY, F.col(label_col).alias("predicted"), grade.alias("grade"))


def stand_in_gate(rows: DataFrame) -> Column:
    """A fixed stand-in gate: long care (90 days or more) counts as possibly disabling."""
    return F.when(F.col("yoyang_ilsu") >= F.lit(90), F.lit("Y")).otherwise(F.lit("N"))


def stand_in_part_grades() -> dict[str, Column]:
    """A fixed stand-in part model: a grade when the main injury sites touch the part."""
    grades = {"8": "12", "9": "13", "10": "14"}
    return {
        schemas.part_label(p): F.when(has_any_item("main_sanghae_buwi_cd", schemas.RELATED_SITES[p]),
                                      F.lit(grades[p])).otherwise(F.lit(schemas.NO_GRADE))
        for p in schemas.MODELLED_PARTS
    }


def gate_parts(rows: DataFrame, gate: Column, part_grades: dict[str, Column], gate_col: str = "gate") -> DataFrame:
    """Part grades only for rows the gate marks ``Y``; every other row keeps ``00`` for each part."""
    gated = rows.withColumn(gate_col, gate)
    return gated.withColumns({
        name: F.when(F.col(gate_col) == F.lit("Y"), grade).otherwise(F.lit(schemas.NO_GRADE))
        for name, grade in part_grades.items()
    })


# Entry points over a folder of tables -------------------------------------------------------

def run_final_grade_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return final_grade_rule(ClaimTables(spark, tables_dir))


def run_fixed_model_scoring(spark: SparkSession, tables_dir: str,
                            as_of: str | _dt.date = features.AS_OF) -> DataFrame:
    rows = features.claim_features_grading(ClaimTables(spark, tables_dir), as_of)
    return fixed_model_scores(rows)


def run_margin_demotion(spark: SparkSession, tables_dir: str, as_of: str | _dt.date = features.AS_OF) -> DataFrame:
    return margin_demotion(run_fixed_model_scoring(spark, tables_dir, as_of))


def run_gated_part_scoring(spark: SparkSession, tables_dir: str,
                           day: str | _dt.date = features.ALARM_DAY) -> DataFrame:
    rows = features.claim_features_alarm(ClaimTables(spark, tables_dir), day)
    gated = gate_parts(rows, stand_in_gate(rows), stand_in_part_grades())
    return gated.select(KEY, "gate", *PART_COLUMNS)
