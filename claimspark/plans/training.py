"""Training sets: the gate table and the spine, arm and leg tables with exact negative sampling.

The chain is: new claims after the cutoff, cleaned and reconciled rulings, the claims that survive
every cleaning step, their training feature rows, a pivot of their part grades, and then per part
all graded rows plus an exact, seeded, per-site draw of ungraded rows. Each site's quota shares the
part's budget (5% of the claims graded for the part) in proportion to the number of non-disabled
claims with that site, within the part's related sites and again within the other sites.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.codes import collapse_classes, list_items
from claimspark.operators import cleaning, labels, sampling
from claimspark.plans import features
from claimspark.settings import materialize
from claimspark.sources.tables import ClaimTables

KEY = schemas.KEY
LOAD_DAY = "load_day"
DEFAULT_SEED = 42


class TrainingInputs:
    """The shared intermediate frames of one training run, built lazily and once.

    ``runs`` (claim and ``load_day``) makes it one run per day, all at once: each claim belongs to the run of
    its day, and budgets, quotas and draws are counted over that run's claims alone. All frames then
    carry ``load_day``.
    """

    def __init__(self, tables: ClaimTables, cutoff: str | _dt.date = features.TRAINING_CUTOFF,
                 seed: int = DEFAULT_SEED, cohort: DataFrame | None = None, runs: DataFrame | None = None):
        self.tables = tables
        self.cutoff = cutoff
        self.seed = seed
        self.by = [] if runs is None else [LOAD_DAY]
        self._runs = runs
        self._cohort = cohort
        self._part_sets: dict[str, DataFrame] = {}

    def _of_run(self, rows: DataFrame) -> DataFrame:
        return rows if self._runs is None else rows.join(self._runs.select(KEY, LOAD_DAY), KEY)

    @cached_property
    def finals(self) -> DataFrame:
        return cleaning.clean_final_rulings(self.tables.final_rulings, self.tables.grade_codes)

    @cached_property
    def reconciled(self) -> DataFrame:
        parts = cleaning.clean_part_rulings(self.tables.part_rulings, self.tables.grade_codes)
        return cleaning.reconcile_part_labels(parts, self.finals)

    @cached_property
    def common(self) -> DataFrame:
        if self._cohort is not None:
            return self._cohort
        return materialize(features.common_training_claims(self.tables, self.cutoff, self._runs))

    @cached_property
    def features(self) -> DataFrame:
        return materialize(self._of_run(features.claim_features_training(self.tables, self.cutoff, cohort=self.common)))

    @cached_property
    def pivot(self) -> DataFrame:
        parts = features.restrict_to_cohort(self.reconciled, self.common)
        keys = self.features.select(KEY).distinct()
        return materialize(self._of_run(labels.pivot_part_grades(keys, parts)))

    @cached_property
    def gate_set(self) -> DataFrame:
        rows = self.features.join(self.finals.select(KEY, schemas.GATE_LABEL), KEY, "inner")
        return materialize(rows.select(*schemas.gate_feature_columns(), schemas.GATE_LABEL, *self.by))

    @cached_property
    def negatives(self) -> DataFrame:
        return negatives_per_site(self.gate_set, self.by)

    @cached_property
    def budgets(self) -> DataFrame:
        return part_sample_budget(self.pivot, by=self.by)

    @cached_property
    def quotas(self) -> DataFrame:
        return materialize(site_quotas(self.negatives, self.budgets, self.by))

    def part_set(self, part: str) -> DataFrame:
        """The part's training rows, drawn once per run and kept in the shared folder."""
        if part not in self._part_sets:
            self._part_sets[part] = materialize(
                training_part_set(self.features, self.pivot, self.quotas, part, self.seed, self.by))
        return self._part_sets[part]


def site_strata(list_col: str = "sanghae_buwi_cd"):
    """The injury sites a row's site list holds, as an array (each site once)."""
    return F.array_distinct(F.filter(list_items(list_col), lambda s: s.isin(schemas.SITES)))


def negatives_per_site(gate_set: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct non-disabled claims per injury site; every one of the 21 sites appears.

    With ``by``, sites are counted per value of those columns, and only where they have claims.
    """
    negatives = gate_set.where(F.col(schemas.GATE_LABEL) == F.lit("N"))
    if by:
        sited = negatives.select(KEY, *by, F.explode(site_strata()).alias("site")).distinct()
        return sited.groupBy(*by, "site").agg(F.count(F.lit(1)).alias("negatives"))
    return sampling.count_by_stratum(negatives, KEY, site_strata(), schemas.SITES, "negatives", "site")


def part_sample_budget(pivot: DataFrame, rate: float = schemas.NEGATIVE_SAMPLE_RATE, by: list[str] | None = None) -> DataFrame:
    """For each modelled part (and value of ``by``): distinct claims graded for it and ``floor(rate * graded)``."""
    by = by or []
    counts = pivot.groupBy(*by).agg(*[
        F.count_distinct(F.when(F.col(schemas.part_label(p)) != F.lit(schemas.NO_GRADE), F.col(KEY))).alias(p)
        for p in schemas.MODELLED_PARTS
    ])
    stacked = counts.select(*by, F.explode(F.array(*[
        F.struct(F.lit(p).alias("buwi_fg"), F.col(f"`{p}`").cast("bigint").alias("graded"))
        for p in schemas.MODELLED_PARTS
    ])).alias("r")).select(*by, "r.*")
    exact_rate = F.lit(Decimal(str(rate)))
    return stacked.withColumn("budget", F.floor(F.col("graded").cast("decimal(20,0)") * exact_rate).cast("bigint"))


def part_site_domain(spark: SparkSession) -> DataFrame:
    """Every (modelled part, injury site) pair with whether the site is related to the part."""
    rows = [(p, s, s in schemas.RELATED_SITES[p]) for p in schemas.MODELLED_PARTS for s in schemas.SITES]
    return spark.createDataFrame(rows, "buwi_fg string, site string, related boolean")


def site_quotas(negatives: DataFrame, budgets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per part and site (and value of ``by``), the negative rows to draw: each site group shares the whole budget."""
    by = by or []
    domain = part_site_domain(negatives.sparkSession)
    rows = (domain.join(budgets.select(*by, "buwi_fg", "budget"), "buwi_fg", "left").join(negatives, [*by, "site"], "left")
            .select(*by, "buwi_fg", "site", "related",
                    F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
                    F.coalesce(F.col("budget"), F.lit(0)).cast("bigint").alias("budget")))
    return sampling.allocate_quotas(rows, [*by, "buwi_fg", "related"], "negatives", "budget")


def training_part_set(features_rows: DataFrame, pivot: DataFrame, quotas: DataFrame, part: str,
                      seed: int = DEFAULT_SEED, by: list[str] | None = None) -> DataFrame:
    """All graded rows for the part plus the exact draw of its ungraded rows per site (and value of ``by``)."""
    by, label = by or [], schemas.part_label(part)
    base = features_rows.join(pivot.select(KEY, label), KEY, "inner")
    positives = base.where(F.col(label) != F.lit(schemas.NO_GRADE))
    part_quotas = quotas.where(F.col("buwi_fg") == F.lit(part)).select(*by, "site", "quota")
    drawn = sampling.sample_exact(part_pool(features_rows, pivot, part), [*by, "site"], part_quotas, "quota", seed).drop("site")
    rows = positives.unionByName(drawn)
    if part == "8":
        rows = rows.withColumn(label, collapse_classes(label, schemas.SPINE_KEPT_LABELS, schemas.SPINE_OTHER_LABEL))
    return rows.select(*schemas.part_feature_columns(part), label, *by)


def part_pool(features_rows: DataFrame, pivot: DataFrame, part: str) -> DataFrame:
    """Ungraded base rows of a part, once per injury site their site list holds."""
    label = schemas.part_label(part)
    base = features_rows.join(pivot.select(KEY, label), KEY, "inner")
    return base.where(F.col(label) == F.lit(schemas.NO_GRADE)).select("*", F.explode(site_strata()).alias("site"))


def approx_negative_sample(features_rows: DataFrame, pivot: DataFrame, quotas: DataFrame, part: str,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-site Bernoulli draw of ungraded rows whose expected size equals the site's quota.

    A row is kept when its seeded hash falls below ``min(1, quota / pool size)``, with no ranking or window.
    Identical rows are numbered, so that each is kept or not by itself.
    """
    pool = part_pool(features_rows, pivot, part)
    sizes = pool.groupBy("site").agg(F.count(F.lit(1)).alias("__n"))
    rates = (sizes.join(quotas.where(F.col("buwi_fg") == F.lit(part)).select("site", "quota"), "site", "inner")
             .select("site", F.least(F.lit(1.0), F.col("quota") / F.col("__n")).alias("__p")))
    copies = sampling.row_copies(pool, ["site", KEY], seed)
    return copies.join(rates, "site", "inner").where("u < __p").select("site", KEY)


def stratified_negative_draw(diagnoses: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact seeded draw of claims per injury site, with the site's number as its quota."""
    pool = diagnoses.where(F.col("sanghae_buwi_cd").isNotNull()).select(
        F.col("sanghae_buwi_cd").alias("site"), KEY).distinct()
    quotas = pool.select("site").distinct().withColumn("quota", F.col("site").try_cast("bigint"))
    return sampling.sample_exact(pool, ["site"], quotas.where(F.col("quota").isNotNull()), "quota", seed)


# Entry points over a folder of tables -------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str) -> TrainingInputs:
    return TrainingInputs(ClaimTables(spark, tables_dir))


def run_pivot_part_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inputs(spark, tables_dir).pivot


def run_negatives_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inputs(spark, tables_dir).negatives


def run_part_sample_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inputs(spark, tables_dir).budgets


def run_site_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inputs(spark, tables_dir).quotas


def run_approx_negative_sample(spark: SparkSession, tables_dir: str, part: str = "8",
                               seed: int = DEFAULT_SEED) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return approx_negative_sample(inputs.features, inputs.pivot, inputs.quotas, part, seed)


def run_stratified_negative_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_negative_draw(ClaimTables(spark, tables_dir).diagnoses)
