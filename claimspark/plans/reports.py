"""Validation and analysis reports over the claim tables.

Every report is a grouped aggregation. Where a report pairs rows of two tables by claim (every
opinion with every ruling, say), each side is first reduced to one row per claim and value with
a count, and the pair counts are products of those counts: a claim with thousands of rows on
both sides costs one row per distinct value, never the full set of pairs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.codes import grade_prefix, is_calendar_date_text
from claimspark.operators import cleaning
from claimspark.plans import features, training
from claimspark.plans.grading import final_grade_rule
from claimspark.settings import new_workspace
from claimspark.sources.tables import ClaimTables

KEY = schemas.KEY

DETAIL_TABLES = ["care_records", "physician_opinions", "care_endings", "diagnoses", "surgeries", "exams",
                 "braces", "final_rulings", "part_rulings"]
ONE_ROW_PER_CLAIM_TABLES = ["claim_master", "care_records", "care_endings", "final_rulings"]
GRADED_TABLES = ["physician_opinions", "final_rulings", "part_rulings"]
DATE_TEXT_COLUMNS = [("exams", "jinryo_from_dt"), ("braces", "jy_dt"), ("final_rulings", "chiyu_dt")]


def _counted(df: DataFrame, cols: list[str], name: str = "__n") -> DataFrame:
    """Rows per distinct value of ``cols`` (map-side combined)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def _finals(tables: ClaimTables) -> DataFrame:
    return cleaning.clean_final_rulings(tables.final_rulings, tables.grade_codes)


def _reconciled(tables: ClaimTables) -> DataFrame:
    return cleaning.reconcile_part_labels(
        cleaning.clean_part_rulings(tables.part_rulings, tables.grade_codes), _finals(tables))


def paired_counts(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                  names: tuple[str, str], key: str = KEY) -> DataFrame:
    """Counts of all same-key pairs of ``left`` and ``right`` rows, per pair of values.

    ``pairs`` is the number of row pairs and ``claims`` the number of distinct keys behind them.
    Each side is counted per key and value first, so the join multiplies counts, not rows.
    """
    lhs = _counted(left.select(key, F.col(left_col).alias(names[0])), [key, names[0]], "__a")
    rhs = _counted(right.select(key, F.col(right_col).alias(names[1])), [key, names[1]], "__b")
    joined = lhs.join(rhs, key, "inner")
    return joined.groupBy(*names).agg(
        F.sum(F.col("__a") * F.col("__b")).cast("bigint").alias("pairs"),
        F.count(F.lit(1)).cast("bigint").alias("claims"))


def invalid_grade_codes_report(tables: ClaimTables) -> DataFrame:
    """Grade codes outside the allowed list, per table, with rows and distinct claims."""
    allowed = tables.grade_codes.select(F.col("janhgae_grade").alias("janghae_grade")).distinct()
    reports = []
    for name in GRADED_TABLES:
        rows = tables.table(name).select(KEY, "janghae_grade").where(F.col("janghae_grade").isNotNull())
        bad = rows.join(allowed, "janghae_grade", "left_anti")
        reports.append(bad.groupBy("janghae_grade").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("claims"))
            .select(F.lit(name).alias("table_name"), "janghae_grade", "rows", "claims"))
    return _union(reports)


def malformed_date_texts(tables: ClaimTables) -> DataFrame:
    """Date texts that are not eight-digit calendar dates from 1900 on, grouped by value."""
    reports = []
    for table, column in DATE_TEXT_COLUMNS:
        values = tables.table(table).select(F.col(column).alias("value")).where(F.col("value").isNotNull())
        bad = values.where(~is_calendar_date_text("value"))
        reports.append(bad.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(f"{table}.{column}").alias("column_name"), "value", "rows"))
    return _union(reports)


def duplicate_claim_rows(tables: ClaimTables) -> DataFrame:
    """Claims with more than one row in tables meant to hold one row per claim.

    Rows are first counted per distinct row (all columns, NULLs and NaNs equal), then per claim,
    so a claim with many rows is two small partial aggregations.
    """
    reports = []
    for name in ONE_ROW_PER_CLAIM_TABLES:
        df = tables.table(name)
        per_row = _counted(df, df.columns)
        per_claim = per_row.groupBy(KEY).agg(
            F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        reports.append(per_claim.where(F.col("rows") > 1)
                       .select(F.lit(name).alias("table_name"), KEY, "rows", "distinct_rows"))
    return _union(reports)


def orphan_detail_rows(tables: ClaimTables) -> DataFrame:
    """Per detail table: all rows, rows whose claim is missing from the master, and those claims."""
    master = tables.claim_master.select(KEY).distinct().withColumn("__known", F.lit(True))
    reports = []
    for name in DETAIL_TABLES:
        per_claim = _counted(tables.table(name).select(KEY), [KEY])
        flagged = per_claim.join(master, KEY, "left")
        orphan = F.col("__known").isNull()
        reports.append(flagged.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, F.lit(1))).cast("bigint").alias("orphan_claims"),
        ).select(F.lit(name).alias("table_name"), "rows", "orphan_rows", "orphan_claims"))
    return _union(reports)


def care_days_by_final_grade(tables: ClaimTables) -> DataFrame:
    """Care-day statistics over every (final ruling, care record) pair of a claim, per grade."""
    grades = _counted(_finals(tables).select(KEY, "janghae_grade"), [KEY, "janghae_grade"], "__f")
    care = (tables.care_records.where(F.col("yoyang_ilsu").isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__c"), F.sum("yoyang_ilsu").alias("__sum"),
        F.min("yoyang_ilsu").alias("__min"), F.max("yoyang_ilsu").alias("__max")))
    joined = grades.join(care, KEY, "inner")
    pairs = F.sum(F.col("__f") * F.col("__c"))
    return joined.groupBy("janghae_grade").agg(
        pairs.cast("bigint").alias("pairs"),
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.min("__min").cast("int").alias("min_days"),
        F.max("__max").cast("int").alias("max_days"),
        (F.sum(F.col("__f").cast("double") * F.col("__sum")) / pairs).alias("mean_days"))


def care_days_quantiles_by_grade(tables: ClaimTables, quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of care days over the (ruling, care record) pairs, per grade.

    The pairs are reduced to a weighted histogram per grade and day count (at most one row per
    grade and distinct day value), and each quantile is read off its cumulative weights: the
    smallest value whose cumulative weight reaches ``ceil(q * pairs)``. The result is exact.
    """
    grades = _counted(_finals(tables).select(KEY, "janghae_grade"), [KEY, "janghae_grade"], "__f")
    care = _counted(tables.care_records.where(F.col("yoyang_ilsu").isNotNull()).select(KEY, "yoyang_ilsu"),
                    [KEY, "yoyang_ilsu"], "__c")
    histogram = (grades.join(care, KEY, "inner")
                 .groupBy("janghae_grade", "yoyang_ilsu")
                 .agg(F.sum(F.col("__f") * F.col("__c")).alias("__w")))
    by_grade = Window.partitionBy("janghae_grade")
    running = by_grade.orderBy("yoyang_ilsu").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = histogram.withColumns({"__cum": F.sum("__w").over(running), "__total": F.sum("__w").over(by_grade)})
    aggs = [F.first("__total").cast("bigint").alias("pairs")]
    for q in quantiles:
        target = F.ceil(F.col("__total") * F.lit(q))
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col("yoyang_ilsu"))).cast("int").alias(f"p{round(q * 100)}"))
    return cumulative.groupBy("janghae_grade").agg(*aggs)


def frequent_diagnosis_codes(tables: ClaimTables, min_share: float = 0.01) -> DataFrame:
    """Codes holding at least ``min_share`` of approved, coded diagnosis rows, with their share.

    Counts are exact: one partial aggregation per partition, one shuffle of per-code counts and
    a one-row total, so memory per task is bounded by the spilling hash aggregate.
    """
    rows = tables.diagnoses.where((F.col("seungin_fg") == F.lit(schemas.APPROVED)) & F.col("sangbyeong_cd").isNotNull())
    counts = _counted(rows.select("sangbyeong_cd"), ["sangbyeong_cd"])
    total = rows.agg(F.count(F.lit(1)).alias("__total"))
    shares = counts.crossJoin(F.broadcast(total)).select(
        "sangbyeong_cd", (F.col("__n") / F.col("__total")).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def approx_distinct_claims_per_code(tables: ClaimTables, lg_k: int = 12) -> DataFrame:
    """Estimated distinct claims per diagnosis code from mergeable HLL sketches.

    Each task builds one sketch per code (``2**lg_k`` buckets at most, about 1.6% relative
    error at ``lg_k=12``); only sketches are shuffled. Small codes stay in the sketch's list
    mode, where counts are exact up to rare hash collisions.
    """
    rows = tables.diagnoses.where(F.col("sangbyeong_cd").isNotNull())
    sketches = rows.groupBy("sangbyeong_cd").agg(F.hll_sketch_agg(KEY, lg_k).alias("__sketch"))
    return sketches.select("sangbyeong_cd", F.hll_sketch_estimate("__sketch").cast("bigint").alias("claims"))


def diagnosis_code_hierarchy_counts(tables: ClaimTables) -> DataFrame:
    """Rows and distinct claims per code prefix of length 1, 2 and 3 over the kept diagnoses."""
    kept = cleaning.clean_diagnoses(tables.diagnoses).select(KEY, "sangbyeong_cd")
    levels = F.explode(F.array(*[
        F.struct(F.lit(n).alias("level"), F.substring("sangbyeong_cd", 1, n).alias("prefix")) for n in (1, 2, 3)]))
    exploded = kept.select(KEY, levels.alias("__l")).select(KEY, "__l.level", "__l.prefix")
    per_claim = _counted(exploded, ["level", "prefix", KEY])
    return per_claim.groupBy("level", "prefix").agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("claims"))


def claims_per_site(tables: ClaimTables) -> DataFrame:
    """Distinct claims per injury site of the kept diagnoses and final disability label."""
    sites = (cleaning.clean_diagnoses(tables.diagnoses).where(F.col("sanghae_buwi_cd").isNotNull())
             .select(KEY, F.col("sanghae_buwi_cd").alias("site")).distinct())
    flags = _finals(tables).select(KEY, schemas.GATE_LABEL).distinct()
    return (sites.join(flags, KEY, "inner").groupBy("site", schemas.GATE_LABEL)
            .agg(F.count(F.lit(1)).cast("bigint").alias("claims")))


def opinion_vs_ruling_agreement(tables: ClaimTables) -> DataFrame:
    """Counts of (opinion grade, ruled grade) over every opinion and cleaned ruling of a claim."""
    opinions = tables.physician_opinions.select(
        KEY, F.coalesce(grade_prefix("janghae_grade"), F.lit(schemas.NO_GRADE)).alias("g"))
    return paired_counts(opinions, "g", _finals(tables), "janghae_grade", ("opinion_grade", "ruled_grade"))


def grade_rule_agreement(tables: ClaimTables) -> DataFrame:
    """Counts of (rule grade, recorded final grade) over the claims having both."""
    rule = final_grade_rule(tables)
    return paired_counts(rule, "final_grade", _finals(tables), "janghae_grade", ("rule_grade", "ruled_grade"))


def part_label_distribution(tables: ClaimTables) -> DataFrame:
    """Rows and distinct claims per body part and grade of the reconciled part rulings."""
    per_claim = _counted(_reconciled(tables).select("buwi_fg", "janghae_grade", KEY), ["buwi_fg", "janghae_grade", KEY])
    return per_claim.groupBy("buwi_fg", "janghae_grade").agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("claims"))


def surgery_rate_by_part_grade(tables: ClaimTables) -> DataFrame:
    """Share of claims with a coded surgery, per modelled body part and part grade."""
    parts = (_reconciled(tables).where(F.col("buwi_fg").isin(schemas.MODELLED_PARTS))
             .select("buwi_fg", "janghae_grade", KEY).distinct())
    operated = (tables.surgeries.where(F.col("suga_cd").isNotNull()).select(KEY).distinct()
                .withColumn("__surgery", F.lit(1)))
    joined = parts.join(operated, KEY, "left")
    return (joined.groupBy("buwi_fg", "janghae_grade")
            .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                 F.count("__surgery").cast("bigint").alias("with_surgery"))
            .withColumn("rate", F.col("with_surgery") / F.col("claims")))


def latest_opinion_per_claim(tables: ClaimTables) -> DataFrame:
    """Each claim's newest opinion (change date, then load time, then grade and text) and its count.

    Exact repeats are removed first; the newest opinion is then the maximum of a struct in the
    ordering above (NULL sorting first), so one grouped aggregation finds it without a window.
    """
    cols = ["last_change_ilsi", "loaded_at", "janghae_grade", "juchiui_sogyeon"]
    distinct = tables.physician_opinions.select(KEY, *cols).distinct()
    latest = distinct.groupBy(KEY).agg(
        F.max(F.struct(*cols)).alias("__latest"), F.count(F.lit(1)).cast("bigint").alias("opinions"))
    return latest.select(KEY, "__latest.janghae_grade", "__latest.juchiui_sogyeon", "__latest.last_change_ilsi",
                         "__latest.loaded_at", "opinions")


def cohort_sizes_by_day(tables: ClaimTables) -> DataFrame:
    """Rows and distinct claims per change day of the grading, alarm and training sources."""
    sources = [("grading", tables.physician_opinions), ("alarm", tables.care_endings),
               ("training", tables.final_rulings)]
    reports = []
    for cohort, df in sources:
        per_claim = _counted(df.select(F.col("last_change_ilsi").alias("day"), KEY), ["day", KEY])
        reports.append(per_claim.groupBy("day").agg(
            F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("claims"))
            .select(F.lit(cohort).alias("cohort"), "day", "rows", "claims"))
    return _union(reports)


def batch_row_counts(tables: ClaimTables, as_of: str | _dt.date = features.AS_OF,
                     day: str | _dt.date = features.ALARM_DAY,
                     cutoff: str | _dt.date = features.TRAINING_CUTOFF, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Rows and distinct claims that each nightly output would write for one run."""
    inputs = training.TrainingInputs(tables, cutoff, seed)
    outputs = [
        ("grading", features.claim_features_grading(tables, as_of)),
        ("alarm", features.claim_features_alarm(tables, day)),
        ("gate", inputs.gate_set),
        ("spine", inputs.part_set("8")),
        ("arm", inputs.part_set("9")),
        ("leg", inputs.part_set("10")),
    ]
    return _union([df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                          F.count_distinct(KEY).cast("bigint").alias("claims"))
                   .select(F.lit(name).alias("output"), "rows", "claims") for name, df in outputs])


def ruled_grades_by_day(tables: ClaimTables) -> DataFrame:
    """Per ruling change day and cleaned two-character final grade: rulings and distinct claims.

    Shows how the mix of final grades moves from day to day, the label mix the nightly training
    load takes in.
    """
    per_claim = _counted(_finals(tables).select(F.col("last_change_ilsi").alias("day"), "janghae_grade", KEY),
                         ["day", "janghae_grade", KEY])
    return per_claim.groupBy("day", "janghae_grade").agg(
        F.sum("__n").cast("bigint").alias("rulings"), F.count(F.lit(1)).cast("bigint").alias("claims"))


def part_ruling_rejects(tables: ClaimTables, quarantine: str | None = None) -> DataFrame:
    """Rejected part rulings with reasons, written to a quarantine table and read back.

    ``quarantine`` is the table folder; by default a fresh folder below the shared folder.
    """
    rejects = cleaning.part_ruling_rejects(tables.part_rulings, tables.grade_codes)
    path = quarantine or f"{new_workspace(tables.spark, 'quarantine')}/part_ruling_rejects"
    rejects.write.mode("errorifexists").parquet(path)
    return tables.spark.read.schema(rejects.schema).parquet(path)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# Entry points over a folder of tables -------------------------------------------------------

def _report(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(ClaimTables(spark, tables_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_invalid_grade_codes_report = _report(invalid_grade_codes_report)
run_malformed_date_texts = _report(malformed_date_texts)
run_duplicate_claim_rows = _report(duplicate_claim_rows)
run_orphan_detail_rows = _report(orphan_detail_rows)
run_care_days_by_final_grade = _report(care_days_by_final_grade)
run_care_days_quantiles_by_grade = _report(care_days_quantiles_by_grade)
run_frequent_diagnosis_codes = _report(frequent_diagnosis_codes)
run_approx_distinct_claims_per_code = _report(approx_distinct_claims_per_code)
run_diagnosis_code_hierarchy_counts = _report(diagnosis_code_hierarchy_counts)
run_claims_per_site = _report(claims_per_site)
run_opinion_vs_ruling_agreement = _report(opinion_vs_ruling_agreement)
run_grade_rule_agreement = _report(grade_rule_agreement)
run_part_label_distribution = _report(part_label_distribution)
run_surgery_rate_by_part_grade = _report(surgery_rate_by_part_grade)
run_latest_opinion_per_claim = _report(latest_opinion_per_claim)
run_cohort_sizes_by_day = _report(cohort_sizes_by_day)
run_batch_row_counts = _report(batch_row_counts)
run_part_ruling_rejects = _report(part_ruling_rejects)
run_ruled_grades_by_day = _report(ruled_grades_by_day)
