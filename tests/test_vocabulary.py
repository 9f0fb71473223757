"""Vocabulary job against reference SQL, and its append-only, rerun-safe behaviour."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimspark.operators import vocabulary as vocab
from claimspark.plans import vocabulary as voc
from claimspark.plans import vocabulary_sql as sql
from claimspark.sources.tables import ClaimTables
from tests.conftest import assert_same_rows

CASES = {
    "extract_code_tokens": (voc.run_extract_code_tokens, sql.EXTRACT_CODE_TOKENS_SQL),
    "unseen_code_tokens": (voc.run_unseen_code_tokens, sql.UNSEEN_CODE_TOKENS_SQL),
    "extend_vocabulary": (voc.run_extend_vocabulary, sql.EXTEND_VOCABULARY_SQL),
    "vocabulary_coverage_by_column": (voc.run_vocabulary_coverage_by_column, sql.VOCABULARY_COVERAGE_BY_COLUMN_SQL),
    "refresh_vocabulary": (voc.run_refresh_vocabulary, sql.REFRESH_VOCABULARY_SQL),
    "replay_vocabulary_growth": (voc.run_replay_vocabulary_growth, sql.REPLAY_VOCABULARY_GROWTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_mid, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, sf_mid), sf_mid, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, query)


def test_tokens_strip_unicode_space(spark):
    """Made-up code lists with tabs, ideographic spaces and an empty piece."""
    rows = [("k1", "A01,\tB02 ", "B02"), ("k2", "　C03　, a01", None), ("k3", "D04,,E 05", "x")]
    df = spark.createDataFrame(rows, "wonbu_no string, c1 string, c2 string")
    got = {r["token"]: r["code_column"] for r in voc.extract_code_tokens(df, ["c1", "c2"]).collect()}
    assert got == {"A01": "c1", "B02": "c1", "C03": "c1", "a01": "c1", "D04": "c1", "": "c1", "E 05": "c1", "x": "c2"}


def test_consecutive_ids_over_many_partitions(spark):
    df = spark.range(0, 5000).select(F.format_string("t%05d", (F.lit(4999) - F.col("id"))).alias("token"))
    out = vocab.consecutive_ids(df.repartition(13), ["token"], F.lit(100), "token_id").collect()
    ids = {r["token"]: r["token_id"] for r in out}
    assert sorted(ids.values()) == list(range(100, 5100))
    assert all(ids[f"t{i:05d}"] == 100 + i for i in range(5000))


def test_refresh_twice_adds_nothing(spark, sf_mid):
    root = os.path.join(tempfile.mkdtemp(prefix="vocab-"), "store")
    first = {r[0]: r[1] for r in voc.run_refresh_vocabulary(spark, sf_mid, root).collect()}
    second = {r[0]: r[1] for r in voc.run_refresh_vocabulary(spark, sf_mid, root).collect()}
    assert sum(v for k, v in first.items() if k != "total") > 0
    assert all(v == 0 for k, v in second.items() if k != "total")
    assert second["total"] == first["total"]
    store = voc.VocabularyStore(spark, root)
    assert store.versions() == [1, 2]
    old = ClaimTables(spark, sf_mid).code_vocabulary
    kept = store.latest().join(old, ["token", "token_id"], "inner").count()
    assert kept == old.count()
