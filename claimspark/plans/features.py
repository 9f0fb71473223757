"""Feature rows: one flattened row per claim combination, in one of three profiles.

* ``grading``: claims whose physician opinion changed the day before the run date; every
  combination of master, care and that day's opinion rows.
* ``alarm``: claims whose care ended (without a disability claim) on the alarm day; master
  and care rows, no opinion columns.
* ``training``: new, fully cleaned claims; master, care and all opinions of the claim, with
  treatments that carry an eight-character date text.

The cohort is applied to every detail table with a semi join before aggregating, so a
nightly run aggregates only its few hundred claims rather than the whole history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.codes import grade_prefix
from claimspark.operators import aggregates, cleaning
from claimspark.settings import materialize
from claimspark.sources.tables import ClaimTables, as_date, scan_changed_on

KEY = schemas.KEY

AS_OF = _dt.date(2025, 1, 2)
ALARM_DAY = _dt.date(2025, 1, 1)
TRAINING_CUTOFF = _dt.date(2024, 12, 31)


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key: str = KEY) -> DataFrame:
    """Semi join: rows of ``df`` whose key is in the cohort."""
    return df.join(cohort.select(key), key, "left_semi")


def opinion_columns(opinions: DataFrame) -> DataFrame:
    """Opinion text, its two-character grade and the grade code as stored."""
    return opinions.select(
        KEY, "juchiui_sogyeon",
        grade_prefix("janghae_grade").alias("janghae_grade"),
        F.col("janghae_grade").alias("janghae_grade_old"),
        *[c for c in opinions.columns if c not in (KEY, "juchiui_sogyeon", "janghae_grade")],
    )


def scoring_claim_rows(master: DataFrame, care: DataFrame) -> DataFrame:
    """Master and care rows for scoring: missing age and care days become 1, ratio capped at 1."""
    care_cols = care.select(
        KEY,
        F.coalesce(F.col("yoyang_ilsu"), F.lit(1)).alias("yoyang_ilsu"),
        cleaning.ratio_capped().alias("ipwon_biyul"),
    )
    master_cols = master.withColumn("age", F.coalesce(F.col("age"), F.lit(1)))
    return master_cols.join(care_cols, KEY, "inner")


def training_claim_rows(master: DataFrame, care: DataFrame) -> DataFrame:
    """Master and care rows for training: cleaned, so bad ages and dead or zero-day care go."""
    return cleaning.clean_claim_master(master).join(cleaning.clean_care_records(care), KEY, "inner")


def attach_claim_lists(rows: DataFrame, diagnoses: DataFrame, surgeries: DataFrame, exams: DataFrame,
                       braces: DataFrame, cohort: DataFrame | None, profile: str) -> DataFrame:
    """Left-attach diagnosis and treatment lists; claims without diagnoses get a count of 0.

    Diagnoses are made distinct before they meet the cohort: a join on the claim would bring all rows of a
    claim that is entered again and again to one task. Where the cohort is small enough to be sent to every
    task, Spark applies it first. Without a ``cohort`` all claims take part.
    """
    of_cohort = lambda df: df if cohort is None else restrict_to_cohort(df, cohort)
    diag = aggregates.diagnosis_lists(of_cohort(aggregates.distinct_diagnoses(cleaning.clean_diagnoses(diagnoses))))
    treat = aggregates.treatment_lists(of_cohort(aggregates.usable_treatments(surgeries, exams, braces, profile)))
    out = rows.join(diag, KEY, "left").join(treat, KEY, "left")
    return out.withColumn("sangbyeong_nunique", F.coalesce(F.col("sangbyeong_nunique"), F.lit(0)))


def claim_features(tables: ClaimTables, cohort: DataFrame | None, profile: str,
                   opinions: DataFrame | None = None, extra: list[str] | None = None) -> DataFrame:
    """Feature rows for the claims of ``cohort`` (all without one) in one profile.

    ``opinions`` (already restricted to the wanted rows) joins the opinion columns when given.
    ``extra`` names opinion columns to carry along after the features, such as the change date.
    """
    master, care = tables.claim_master, tables.care_records
    if cohort is not None:
        master, care = restrict_to_cohort(master, cohort), restrict_to_cohort(care, cohort)
    if profile == "training":
        rows = training_claim_rows(master, care)
        treatment_profile = "training"
    else:
        rows = scoring_claim_rows(master, care)
        treatment_profile = "scoring"
    columns = list(schemas.FEATURE_COLUMNS)
    if opinions is not None:
        opinions = opinions if cohort is None else restrict_to_cohort(opinions, cohort)
        rows = rows.join(opinion_columns(opinions), KEY, "inner")
        columns = list(schemas.FEATURE_COLUMNS_WITH_OPINION)
    out = attach_claim_lists(rows, tables.diagnoses, tables.surgeries, tables.exams, tables.braces,
                             cohort, treatment_profile)
    return out.select(*columns, *(extra or []))


def grading_cohort(opinions: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Opinion rows changed the day before the run date."""
    return scan_changed_on(opinions, "last_change_ilsi", as_date(as_of) - _dt.timedelta(days=1))


def claim_features_grading(tables: ClaimTables, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Grading feature rows: master x care x yesterday's opinions, with all lists attached."""
    opinions = grading_cohort(tables.physician_opinions, as_of)
    cohort = opinions.select(KEY).distinct()
    return claim_features(tables, cohort, "grading", opinions=opinions)


def alarm_cohort(care_endings: DataFrame, day: str | _dt.date) -> DataFrame:
    """Distinct claims whose care ending changed on the alarm day."""
    return scan_changed_on(care_endings, "last_change_ilsi", day).select(KEY).distinct()


def claim_features_alarm(tables: ClaimTables, day: str | _dt.date = ALARM_DAY) -> DataFrame:
    """Alarm feature rows: master x care for ended-care claims, without opinion columns."""
    return claim_features(tables, alarm_cohort(tables.care_endings, day), "alarm")


def claim_feature_snapshot(tables: ClaimTables) -> DataFrame:
    """Scoring-profile feature rows for every claim in the master (for backfills and ad-hoc scoring)."""
    return claim_features(tables, None, "alarm")


def common_training_claims(tables: ClaimTables, cutoff: str | _dt.date = TRAINING_CUTOFF, new: DataFrame | None = None) -> DataFrame:
    """New training claims that survive cleaning in master, care, final and reconciled part rulings.

    ``new`` names the claims to start from; without it, those first ruled on after ``cutoff``.
    """
    finals = cleaning.clean_final_rulings(tables.final_rulings, tables.grade_codes)
    parts = cleaning.reconcile_part_labels(
        cleaning.clean_part_rulings(tables.part_rulings, tables.grade_codes), finals)
    new = cleaning.new_training_claims(tables.final_rulings, cutoff) if new is None else new
    return cleaning.common_keys([
        new,
        cleaning.clean_claim_master(tables.claim_master),
        cleaning.clean_care_records(tables.care_records),
        finals,
        parts,
    ])


def claim_features_training(tables: ClaimTables, cutoff: str | _dt.date = TRAINING_CUTOFF,
                            cohort: DataFrame | None = None) -> DataFrame:
    """Training feature rows for the common training claims, with all their opinions.

    Every detail table is restricted to the claims, so these are found once and kept.
    """
    cohort = materialize(common_training_claims(tables, cutoff)) if cohort is None else cohort
    return claim_features(tables, cohort, "training", opinions=tables.physician_opinions)


# Entry points over a folder of tables -------------------------------------------------------

def run_claim_features_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_features_training(ClaimTables(spark, tables_dir))


def run_claim_feature_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_feature_snapshot(ClaimTables(spark, tables_dir))


def run_diagnosis_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables(spark, tables_dir)
    return aggregates.diagnosis_lists(aggregates.distinct_diagnoses(cleaning.clean_diagnoses(t.diagnoses)))


def run_treatment_lists(spark: SparkSession, tables_dir: str, profile: str = "scoring") -> DataFrame:
    t = ClaimTables(spark, tables_dir)
    return aggregates.treatment_lists(aggregates.usable_treatments(t.surgeries, t.exams, t.braces, profile))


def run_clean_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_diagnoses(ClaimTables(spark, tables_dir).diagnoses)


def run_clean_exams_and_braces(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables(spark, tables_dir)
    return cleaning.clean_exams_and_braces(t.exams, t.braces)


def run_clean_claim_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_claim_master(ClaimTables(spark, tables_dir).claim_master)


def run_clean_care_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_care_records(ClaimTables(spark, tables_dir).care_records)


def run_scan_opinions_changed_on(spark: SparkSession, tables_dir: str,
                                 day: str | _dt.date = AS_OF - _dt.timedelta(days=1)) -> DataFrame:
    return scan_changed_on(ClaimTables(spark, tables_dir).physician_opinions, "last_change_ilsi", day)


def run_scan_rulings_changed_since(spark: SparkSession, tables_dir: str,
                                   cutoff: str | _dt.date = TRAINING_CUTOFF) -> DataFrame:
    return cleaning.claims_changed_since(ClaimTables(spark, tables_dir).final_rulings, cutoff)


def run_latest_opinion_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from claimspark.sources.tables import scan_latest_batch
    return scan_latest_batch(ClaimTables(spark, tables_dir).physician_opinions, "last_change_ilsi")


def run_new_training_claims(spark: SparkSession, tables_dir: str,
                            cutoff: str | _dt.date = TRAINING_CUTOFF) -> DataFrame:
    return cleaning.new_training_claims(ClaimTables(spark, tables_dir).final_rulings, cutoff)


def run_common_training_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_training_claims(ClaimTables(spark, tables_dir))


def run_clean_final_rulings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables(spark, tables_dir)
    return cleaning.clean_final_rulings(t.final_rulings, t.grade_codes)


def run_clean_part_rulings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables(spark, tables_dir)
    return cleaning.clean_part_rulings(t.part_rulings, t.grade_codes)


def run_reconcile_part_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables(spark, tables_dir)
    finals = cleaning.clean_final_rulings(t.final_rulings, t.grade_codes)
    return cleaning.reconcile_part_labels(cleaning.clean_part_rulings(t.part_rulings, t.grade_codes), finals)
