"""Training-set job: deterministic inputs against reference SQL, random draws against their rules."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.operators import sampling
from claimspark.plans import training as tr
from claimspark.plans import training_loads
from claimspark.plans import training_sql as sql
from tests.conftest import assert_same_rows

CASES = {
    "pivot_part_grades": (tr.run_pivot_part_grades, sql.PIVOT_PART_GRADES_SQL),
    "training_gate_set": (training_loads.run_training_gate_set, sql.TRAINING_GATE_SET_SQL),
    "negatives_per_site": (tr.run_negatives_per_site, sql.NEGATIVES_PER_SITE_SQL),
    "part_sample_budget": (tr.run_part_sample_budget, sql.PART_SAMPLE_BUDGET_SQL),
    "site_quotas": (tr.run_site_quotas, sql.SITE_QUOTAS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_mid, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, sf_mid), sf_mid, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, query)


def _key(row, columns):
    return tuple(row[c] for c in columns)


@pytest.mark.parametrize("part", schemas.MODELLED_PARTS)
def test_part_set_holds_positives_and_exact_quotas(spark, sf_mid, part):
    """Every graded row is kept once; ungraded rows come to sum(min(quota, pool)) and lie in the pools."""
    inputs = tr.TrainingInputs(tr.ClaimTables(spark, sf_mid))
    label = schemas.part_label(part)
    columns = schemas.part_feature_columns(part) + [label]
    base = inputs.features.join(inputs.pivot.select(schemas.KEY, label), schemas.KEY, "inner").collect()
    quotas = {r["site"]: r["quota"] for r in inputs.quotas.where(F.col("buwi_fg") == part).collect()}
    out = inputs.part_set(part).collect()

    def shown(row):
        values = dict(row.asDict())
        if part == "8" and values[label] not in schemas.SPINE_KEPT_LABELS:
            values[label] = schemas.SPINE_OTHER_LABEL
        return tuple(values[c] for c in columns)

    positives = collections.Counter(shown(r) for r in base if r[label] != "00")
    pools = collections.defaultdict(list)
    for r in base:
        if r[label] == "00" and r["sanghae_buwi_cd"]:
            for site in set(r["sanghae_buwi_cd"].split(", ")):
                if site in quotas:
                    pools[site].append(shown(r))
    drawn = collections.Counter(_key(r, columns) for r in out if r[label] == "00")
    kept = collections.Counter(_key(r, columns) for r in out if r[label] != "00")
    assert kept == positives
    assert sum(drawn.values()) == sum(min(quotas[s], len(pools[s])) for s in quotas)
    pooled = set().union(*[set(rows) for rows in pools.values()]) if pools else set()
    assert set(drawn) <= pooled


def test_part_set_repeats_with_the_same_seed(spark, sf_mid):
    first = tr.TrainingInputs(tr.ClaimTables(spark, sf_mid), seed=7).part_set("9").collect()
    second = tr.TrainingInputs(tr.ClaimTables(spark, sf_mid), seed=7).part_set("9").collect()
    assert collections.Counter(map(tuple, first)) == collections.Counter(map(tuple, second))


def test_stratified_draw_against_brute_force(spark, sf_mid):
    """Each site draws exactly min(quota, pool) distinct pool members, repeatably."""
    diagnoses = tr.ClaimTables(spark, sf_mid).diagnoses
    pools = collections.defaultdict(set)
    for r in diagnoses.where(F.col("sanghae_buwi_cd").isNotNull()).select("sanghae_buwi_cd", "wonbu_no").collect():
        pools[r[0]].add(r[1])
    out = tr.run_stratified_negative_draw(spark, sf_mid).collect()
    again = tr.run_stratified_negative_draw(spark, sf_mid).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))
    per_site = collections.defaultdict(list)
    for site, key in out:
        per_site[site].append(key)
    for site, pool in pools.items():
        quota = int(site)
        assert len(per_site[site]) == len(set(per_site[site])) == min(quota, len(pool))
        assert set(per_site[site]) <= pool


def test_stratified_draw_on_a_hot_stratum(spark):
    """One stratum with most of the pool still gets an exact draw; a tiny quota on it is exact too."""
    rows = [("hot", f"k{i:05d}") for i in range(20000)] + [("cold", f"c{i}") for i in range(5)]
    pool = spark.createDataFrame(rows, "stratum string, key string")
    quotas = spark.createDataFrame([("hot", 3), ("cold", 10)], "stratum string, quota bigint")
    out = sampling.sample_exact(pool, ["stratum"], quotas, "quota", seed=1).collect()
    counts = collections.Counter(r["stratum"] for r in out)
    assert counts == {"hot": 3, "cold": 5}
    assert len({r["key"] for r in out}) == 8


def test_stratified_draw_never_gathers_a_pool_by_its_stratum(spark, monkeypatch):
    """Rows may be dealt out by stratum only once they are counted or lie in the range where the quota is reached."""
    pool = spark.range(1000).selectExpr("'a' AS stratum", "id")
    quotas = spark.createDataFrame([("a", 10), ("b", 5)], "stratum string, quota long")
    gathered, row_copies = [], sampling.row_copies

    def watched(rows, strata, *rest):
        gathered.append(rows._jdf.queryExecution().executedPlan().toString())
        return row_copies(rows, strata, *rest)

    monkeypatch.setattr(sampling, "row_copies", watched)
    assert sampling.sample_exact(pool, ["stratum"], quotas, "quota", seed=1).count() == 10
    assert "Exchange" not in gathered[0]


def test_approx_sample_stays_in_pools_and_near_quota(spark, sf_mid):
    """Kept rows come from their site's pool; sites with quota >= 100 land within 4 sigma."""
    import math

    inputs = tr.TrainingInputs(tr.ClaimTables(spark, sf_mid))
    pool = tr.part_pool(inputs.features, inputs.pivot, "8").select("site", schemas.KEY)
    kept = tr.approx_negative_sample(inputs.features, inputs.pivot, inputs.quotas, "8")
    assert kept.join(pool, ["site", schemas.KEY], "left_anti").count() == 0
    counts = collections.Counter(r["site"] for r in kept.collect())
    for r in inputs.quotas.where(F.col("buwi_fg") == "8").collect():
        if r["quota"] >= 100:
            assert abs(counts[r["site"]] - r["quota"]) <= 4 * math.sqrt(r["quota"])
