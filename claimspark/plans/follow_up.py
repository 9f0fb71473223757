"""What follows from graded claims: whom to notify, and which claims need no medical consultation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.operators import models as ml
from claimspark.plans import features, jobs, models
from claimspark.settings import materialize, new_workspace
from claimspark.sources.store import grading_table
from claimspark.sources.tables import ClaimTables, as_date

KEY = schemas.KEY
QUARTERS_BACK = 2


def quarter_before(as_of: str | _dt.date, back: int = QUARTERS_BACK) -> tuple[_dt.date, _dt.date]:
    """First and last day of the calendar quarter ``back`` quarters before that of ``as_of``."""
    day = as_date(as_of)
    first = lambda number: _dt.date(number // 4, number % 4 * 3 + 1, 1)
    number = day.year * 4 + (day.month - 1) // 3 - back
    return first(number), first(number + 1) - _dt.timedelta(days=1)


def notice_cohort(tables: ClaimTables, as_of: str | _dt.date = features.AS_OF) -> DataFrame:
    """Claims whose care ended in the quarter that is due and that no physician gave an opinion on.

    ``care_ended_on`` is the latest change of the claim's care ending within the quarter.
    """
    start, end = quarter_before(as_of)
    ended = tables.care_endings.where(F.col("last_change_ilsi").between(F.lit(start), F.lit(end)))
    latest = ended.groupBy(KEY).agg(F.max("last_change_ilsi").alias("care_ended_on"))
    return latest.join(tables.physician_opinions.select(KEY), KEY, "left_anti")


def alarm_notice_list(run: models.ModelRun, as_of: str | _dt.date = features.AS_OF) -> DataFrame:
    """Each claim that is due for a notice, with whether the gate model finds a disability likely.

    A claim with several feature rows is likely disabled if one of them is. Claims without a master or care
    record can't be judged and are left out. No model is loaded if no claim is due.
    """
    cohort = materialize(notice_cohort(run.tables, as_of))
    rows = materialize(features.claim_features(run.tables, cohort, "alarm"))
    if rows.isEmpty():
        return cohort.select(KEY, "care_ended_on", F.lit("N").alias("likely_disabled")).limit(0)
    # 'Y' sorts after 'N'.
    judged = ml.score(run.model("gate"), rows, [KEY]).groupBy(KEY).agg(F.max("predicted").alias("likely_disabled"))
    return cohort.join(judged, KEY).select(KEY, "care_ended_on", "likely_disabled")


def consultation_skip_list(graded: DataFrame) -> DataFrame:
    """Per claim of a grading run, the physicians' and the models' grades and whether they settle the claim.

    A claim can skip the consultation if all its opinions and all its predictions name one and the same grade.
    """
    grades = lambda column: F.array_sort(F.collect_set(F.coalesce(column, F.lit(schemas.NO_GRADE))))
    listed = graded.groupBy(KEY).agg(
        grades(F.col("janghae_grade")).alias("opinion_grades"), grades(F.col("final_janghae_grade")).alias("final_grades")
    )
    agreed: Column = (F.size("opinion_grades") == 1) & (F.col("opinion_grades") == F.col("final_grades"))
    return listed.withColumn("can_skip", agreed)


# Entry points over a folder of tables -------------------------------------------------------

def run_alarm_notice_list(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    return alarm_notice_list(models.ModelRun(ClaimTables(spark, tables_dir), root=models_dir))


def run_consultation_skip_list(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Grade last night's opinions and list which of their claims can skip the consultation."""
    run = models.ModelRun(ClaimTables(spark, tables_dir), root=models_dir)
    return consultation_skip_list(jobs.grade_claims_nightly(run, grading_table(spark, new_workspace(spark, "predictions"))))
