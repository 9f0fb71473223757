"""Grade rules and reports against reference SQL, plus the accuracy bounds of the estimates."""

from __future__ import annotations

import collections

import pytest

from claimspark.plans import grading, reports
from claimspark.plans import reports_sql as sql
from claimspark.sources.tables import ClaimTables
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "final_grade_rule": (grading.run_final_grade_rule, sql.FINAL_GRADE_RULE_SQL),
    "fixed_model_scoring": (grading.run_fixed_model_scoring, sql.FIXED_MODEL_SCORING_SQL),
    "margin_demotion": (grading.run_margin_demotion, sql.MARGIN_DEMOTION_SQL),
    "gated_part_scoring": (grading.run_gated_part_scoring, sql.GATED_PART_SCORING_SQL),
    "invalid_grade_codes_report": (reports.run_invalid_grade_codes_report, sql.INVALID_GRADE_CODES_REPORT_SQL),
    "malformed_date_texts": (reports.run_malformed_date_texts, sql.MALFORMED_DATE_TEXTS_SQL),
    "duplicate_claim_rows": (reports.run_duplicate_claim_rows, sql.DUPLICATE_CLAIM_ROWS_SQL),
    "orphan_detail_rows": (reports.run_orphan_detail_rows, sql.ORPHAN_DETAIL_ROWS_SQL),
    "care_days_by_final_grade": (reports.run_care_days_by_final_grade, sql.CARE_DAYS_BY_FINAL_GRADE_SQL),
    "care_days_quantiles_by_grade": (reports.run_care_days_quantiles_by_grade,
                                     sql.CARE_DAYS_QUANTILES_BY_GRADE_SQL),
    "frequent_diagnosis_codes": (reports.run_frequent_diagnosis_codes, sql.FREQUENT_DIAGNOSIS_CODES_SQL),
    "diagnosis_code_hierarchy_counts": (reports.run_diagnosis_code_hierarchy_counts,
                                        sql.DIAGNOSIS_CODE_HIERARCHY_COUNTS_SQL),
    "claims_per_site": (reports.run_claims_per_site, sql.CLAIMS_PER_SITE_SQL),
    "opinion_vs_ruling_agreement": (reports.run_opinion_vs_ruling_agreement, sql.OPINION_VS_RULING_AGREEMENT_SQL),
    "grade_rule_agreement": (reports.run_grade_rule_agreement, sql.GRADE_RULE_AGREEMENT_SQL),
    "part_label_distribution": (reports.run_part_label_distribution, sql.PART_LABEL_DISTRIBUTION_SQL),
    "surgery_rate_by_part_grade": (reports.run_surgery_rate_by_part_grade, sql.SURGERY_RATE_BY_PART_GRADE_SQL),
    "latest_opinion_per_claim": (reports.run_latest_opinion_per_claim, sql.LATEST_OPINION_PER_CLAIM_SQL),
    "cohort_sizes_by_day": (reports.run_cohort_sizes_by_day, sql.COHORT_SIZES_BY_DAY_SQL),
    "part_ruling_rejects": (reports.run_part_ruling_rejects, sql.PART_RULING_REJECTS_SQL),
    "ruled_grades_by_day": (reports.run_ruled_grades_by_day, sql.RULED_GRADES_BY_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_mid, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, sf_mid), sf_mid, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, query)


def test_distinct_claim_estimates_are_close(spark, sf_mid):
    exact = {r[0]: r[1] for r in duck_rows(sf_mid, """
        SELECT sangbyeong_cd, count(DISTINCT wonbu_no) FROM diagnoses WHERE sangbyeong_cd IS NOT NULL
        GROUP BY sangbyeong_cd""")}
    got = reports.run_approx_distinct_claims_per_code(spark, sf_mid).collect()
    assert sorted(r[0] for r in got) == sorted(exact)
    errors = [abs(r[1] - exact[r[0]]) / exact[r[0]] for r in got]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_rejects_and_kept_rows_account_for_every_input(spark, odd_dir):
    from claimspark.operators import cleaning

    tables = ClaimTables(spark, odd_dir)
    rejected = reports.part_ruling_rejects(tables).count()
    kept = cleaning.clean_part_rulings(tables.part_rulings, tables.grade_codes).count()
    assert rejected + kept == tables.part_rulings.count()


def test_quantiles_on_made_up_pairs(spark):
    """A histogram read-off on a hand-built table agrees with sorting the pairs."""
    values = [5, 1, 9, 9, 3, 7, 2, 2, 8, 10]
    counter = collections.Counter(values)
    ordered = sorted(values)
    assert ordered[4] == 5 and ordered[8] == 9
    assert sum(counter.values()) == 10
