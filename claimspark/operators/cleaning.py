"""Row filters and repairs that make the claim tables usable.

Every function is a narrow transformation (no shuffle) except the ones that check a grade
code against the allowed list, which use a semi join that adaptive execution turns into a
broadcast join when the list is measured small.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.codes import (
    cap_upper,
    code_hierarchy,
    disability_flag,
    grade_prefix,
    nan_to_null,
    not_equal_keep_null,
)
from claimspark.sources.tables import as_date

KEY = schemas.KEY


def keep_in_range(df: DataFrame, col: str, low: float | None = None, high: float | None = None) -> DataFrame:
    """Open bounds ``low < col < high``; NULL is dropped."""
    cond = F.col(col).isNotNull()
    if low is not None:
        cond = cond & (F.col(col) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(col) < F.lit(high))
    return df.where(cond)


def exclude_value(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drops rows equal to ``value``; NULL is kept."""
    return df.where(not_equal_keep_null(col, value))


def keep_equal(df: DataFrame, col: str, value: str) -> DataFrame:
    return df.where(F.col(col).cast("string") == F.lit(value))


def keep_length(df: DataFrame, col: str, n: int = 8) -> DataFrame:
    """Rows whose text has exactly ``n`` characters; no calendar check; NULL is dropped."""
    return df.where(F.length(F.col(col)) == F.lit(n))


def keep_since_or_null(df: DataFrame, col: str, yyyymmdd: int) -> DataFrame:
    """Rows whose date text is NULL, or all digits with an integer value of at least ``yyyymmdd``."""
    text = F.col(col)
    digits = text.rlike("^[0-9]+$")
    return df.where(text.isNull() | (digits & (text.try_cast("double") >= F.lit(float(yyyymmdd)))))


def apply_correction(df: DataFrame, trigger: str, pairs: dict[str, str]) -> DataFrame:
    """Where ``trigger`` is set, each target column takes its corrected column, even a NULL one."""
    fixed = {target: F.when(F.col(trigger).isNotNull(), F.col(source)).otherwise(F.col(target))
             for target, source in pairs.items()}
    return df.withColumns(fixed)


def ratio_capped(col: str = "ipwon_biyul", limit: float = 1.0):
    """Inpatient ratio: NaN to NULL first (NaN sorts above every number), then capped."""
    return cap_upper(nan_to_null(col), limit)


def clean_claim_master(claim_master: DataFrame) -> DataFrame:
    """Claims usable for training: age strictly between 0 and 100."""
    return keep_in_range(claim_master, "age", 0, 100)


def clean_care_records(care_records: DataFrame) -> DataFrame:
    """Care records usable for training: not died in care, positive care days, capped ratio."""
    kept = exclude_value(care_records, "yoyang_jung_samang", "Y")
    kept = keep_in_range(kept, "yoyang_ilsu", 0, None)
    return kept.select(KEY, "yoyang_ilsu", ratio_capped().alias("ipwon_biyul"))


def clean_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Approved diagnoses with corrections applied, coded rows only, with code prefixes."""
    kept = keep_equal(diagnoses, "seungin_fg", schemas.APPROVED)
    kept = apply_correction(kept, "bojeong_sangbyeong_cd", {
        "sangbyeong_cd": "bojeong_sangbyeong_cd",
        "sangse_sangbyeong_nm": "bojeong_sangse_sangbyeong_nm",
    })
    kept = kept.where(F.col("sangbyeong_cd").isNotNull())
    major, middle, small = code_hierarchy("sangbyeong_cd")
    return kept.select(
        KEY, "sangbyeong_fg", "sanghae_buwi_cd", "sangbyeong_cd", "sangse_sangbyeong_nm",
        major.alias("sangbyeong_cd_major"), middle.alias("sangbyeong_cd_middle"),
        small.alias("sangbyeong_cd_small"),
    )


def usable_surgeries(surgeries: DataFrame) -> DataFrame:
    return surgeries.where(F.col("suga_cd").isNotNull())


def usable_exams(exams: DataFrame, dated: bool) -> DataFrame:
    """Coded, approved exams; with ``dated``, only those with an eight-character date text."""
    kept = keep_equal(exams.where(F.col("suga_cd").isNotNull()), "seungin_fg", schemas.APPROVED)
    return keep_length(kept, "jinryo_from_dt", 8) if dated else kept


def usable_braces(braces: DataFrame, dated: bool) -> DataFrame:
    kept = braces.where(F.col("suga_cd").isNotNull())
    return keep_length(kept, "jy_dt", 8) if dated else kept


def clean_exams_and_braces(exams: DataFrame, braces: DataFrame) -> DataFrame:
    """Exam and brace rows usable for training, stacked with their kind and date text."""
    e = usable_exams(exams, dated=True).select(
        F.lit("exam").alias("kind"), KEY, "suga_cd", F.col("jinryo_from_dt").alias("date_text"))
    b = usable_braces(braces, dated=True).select(
        F.lit("brace").alias("kind"), KEY, "suga_cd", F.col("jy_dt").alias("date_text"))
    return e.unionByName(b)


def keep_listed(df: DataFrame, col: str, lookup: DataFrame, lookup_col: str) -> DataFrame:
    """Rows whose code exactly equals a value of the lookup (semi join)."""
    allowed = lookup.select(F.col(lookup_col).alias("__listed")).distinct()
    return df.join(allowed, F.col(col) == F.col("__listed"), "left_semi")


def clean_final_rulings(final_rulings: DataFrame, grade_codes: DataFrame) -> DataFrame:
    """Final rulings as a two-character grade and a yes/no disability label."""
    kept = exclude_value(final_rulings, "grade_sanjeng_fg", schemas.AGGRAVATED_RULING)
    kept = keep_since_or_null(kept, "chiyu_dt", schemas.OLDEST_RECOVERY_DATE)
    kept = kept.withColumn("janghae_grade", F.coalesce("janghae_grade", F.lit(schemas.NO_GRADE_CODE)))
    kept = keep_listed(kept, "janghae_grade", grade_codes, "janhgae_grade")
    grade = grade_prefix("janghae_grade")
    return kept.select(
        KEY, grade.alias("janghae_grade"), disability_flag(grade).alias(schemas.GATE_LABEL), "last_change_ilsi")


def _part_rules(grade_code, grade2, buwi, jwau, listed):
    """Rejection rules for part rulings, in the order they are checked."""
    return [
        ("adjusted", F.col("grade_sanjeng_fg").eqNullSafe(F.lit(schemas.ADJUSTED_RULING))),
        ("unlisted_grade", ~listed),
        ("graded_without_part", (grade2 != F.lit(schemas.NO_GRADE)) & buwi.isNull()),
        ("side_on_part_3_to_8", buwi.isin(schemas.PARTS_WITHOUT_SIDE) & jwau.isNotNull()),
    ]


def _with_listed_flag(part_rulings: DataFrame, grade_codes: DataFrame) -> DataFrame:
    allowed = grade_codes.select(F.col("janhgae_grade").alias("__listed")).distinct()
    code = F.coalesce(F.col("janghae_grade"), F.lit(schemas.NO_GRADE_CODE))
    return (part_rulings.withColumn("__code", code)
            .join(allowed, F.col("__code") == F.col("__listed"), "left")
            .withColumn("__is_listed", F.col("__listed").isNotNull()))


def part_ruling_reason(part_rulings: DataFrame, grade_codes: DataFrame) -> DataFrame:
    """Every part ruling with ``reason``, the first cleaning rule it breaks, or NULL when kept."""
    flagged = _with_listed_flag(part_rulings, grade_codes)
    rules = _part_rules(F.col("__code"), grade_prefix("__code"), F.col("buwi_fg"), F.col("jwau_fg"),
                        F.col("__is_listed"))
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return flagged.withColumn("reason", reason)


def clean_part_rulings(part_rulings: DataFrame, grade_codes: DataFrame) -> DataFrame:
    """Part rulings without adjusted rulings, unlisted codes or inconsistent part and side rows."""
    kept = exclude_value(part_rulings, "grade_sanjeng_fg", schemas.ADJUSTED_RULING)
    kept = kept.withColumn("janghae_grade", F.coalesce("janghae_grade", F.lit(schemas.NO_GRADE_CODE)))
    kept = keep_listed(kept, "janghae_grade", grade_codes, "janhgae_grade")
    kept = kept.withColumn("janghae_grade", grade_prefix("janghae_grade"))
    graded_without_part = (F.col("janghae_grade") != F.lit(schemas.NO_GRADE)) & F.col("buwi_fg").isNull()
    side_on_fixed_part = F.col("buwi_fg").isin(schemas.PARTS_WITHOUT_SIDE) & F.col("jwau_fg").isNotNull()
    kept = kept.where(~F.coalesce(graded_without_part, F.lit(False)))
    kept = kept.where(~F.coalesce(side_on_fixed_part, F.lit(False)))
    return kept.select(KEY, "janghae_grade", "grade_sanjeng_fg", "buwi_fg", "jwau_fg")


def part_ruling_rejects(part_rulings: DataFrame, grade_codes: DataFrame) -> DataFrame:
    """The part rulings that cleaning drops, as stored, each with the first rule it breaks."""
    return (part_ruling_reason(part_rulings, grade_codes)
            .where(F.col("reason").isNotNull())
            .select(KEY, "janghae_grade", "grade_sanjeng_fg", "buwi_fg", "jwau_fg", "reason"))


def reconcile_part_labels(parts_clean: DataFrame, finals_clean: DataFrame) -> DataFrame:
    """Make part rulings agree with the claim's final rulings.

    A claim with a disabling final ruling loses its ungraded rows that have no part; a claim
    with a no-disability final ruling loses its graded rows. Claims without a final ruling
    keep their rows. The final rulings are first reduced to two flags per claim, so the join
    carries one small row per claim.
    """
    flags = finals_clean.groupBy(KEY).agg(
        F.max((F.col("janghae_grade") != F.lit(schemas.NO_GRADE)).cast("int")).alias("__disabled"),
        F.max((F.col("janghae_grade") == F.lit(schemas.NO_GRADE)).cast("int")).alias("__not_disabled"),
    )
    joined = parts_clean.join(flags, KEY, "left")
    ungraded_partless = (F.col("janghae_grade") == F.lit(schemas.NO_GRADE)) & F.col("buwi_fg").isNull()
    graded = F.col("janghae_grade") != F.lit(schemas.NO_GRADE)
    drop = ((F.coalesce(F.col("__disabled"), F.lit(0)) == 1) & ungraded_partless) | (
        (F.coalesce(F.col("__not_disabled"), F.lit(0)) == 1) & graded)
    return joined.where(~drop).select(KEY, "janghae_grade", "grade_sanjeng_fg", "buwi_fg", "jwau_fg")


def claims_changed_since(final_rulings: DataFrame, cutoff: str | _dt.date) -> DataFrame:
    """Distinct claims with a final ruling changed strictly after the cutoff."""
    return final_rulings.where(F.col("last_change_ilsi") > F.lit(as_date(cutoff))).select(KEY).distinct()


def loaded_by_cutoff(final_rulings: DataFrame, cutoff: str | _dt.date) -> DataFrame:
    """Claims a load at the cutoff already took: their first final ruling is on or before it."""
    return (final_rulings.groupBy(KEY).agg(F.min("last_change_ilsi").alias("__first"))
            .where(F.col("__first") <= F.lit(as_date(cutoff))).select(KEY))


def new_keys(candidates: DataFrame, loaded: DataFrame, key: str = KEY) -> DataFrame:
    """Candidate keys not yet loaded (EXCEPT DISTINCT as an anti join)."""
    return candidates.select(key).distinct().join(loaded.select(key), key, "left_anti")


def new_training_claims(final_rulings: DataFrame, cutoff: str | _dt.date,
                        loaded: DataFrame | None = None) -> DataFrame:
    """Claims with a final ruling changed after the cutoff that no earlier load took.

    Without an explicit ``loaded`` set, a claim counts as loaded when its first final ruling
    falls on or before the cutoff; both facts then come from one aggregation per claim.
    """
    if loaded is not None:
        return new_keys(claims_changed_since(final_rulings, cutoff), loaded)
    return (final_rulings.groupBy(KEY).agg(F.min("last_change_ilsi").alias("__first"))
            .where(F.col("__first") > F.lit(as_date(cutoff))).select(KEY))


def common_keys(frames: list[DataFrame], key: str = KEY) -> DataFrame:
    """Keys present in every frame (INTERSECT as one aggregation).

    Each frame sets a bit of its own. One grouping by key then needs the memory of one hash table, where a chain
    of joins would sort all frames in the same task.
    """
    marked = [frame.select(key, F.lit(1 << i).alias("__frame")) for i, frame in enumerate(frames)]
    found = reduce(DataFrame.union, marked).where(F.col(key).isNotNull()).groupBy(key).agg(F.bit_or("__frame").alias("__frames"))
    return found.where(F.col("__frames") == F.lit((1 << len(frames)) - 1)).select(key)
