"""Reference SQL (DuckDB dialect) for the grade rules and the reports, over views named after the tables.

Pairs are written out literally here (every opinion joined with every ruling, and so on); the
Spark jobs reach the same counts without building the pairs.
"""

from claimspark.plans.features_sql import (
    CLAIM_FEATURES_ALARM_SQL,
    CLAIM_FEATURES_GRADING_SQL,
    DIAGNOSES_CTE,
    FINALS_CTE,
    PARTS_CTE,
    RECONCILED_CTE,
)


def _wrap(feature_sql: str, name: str) -> str:
    """Turns a full feature query into a CTE called ``name`` for the statements below."""
    return f"{name} AS ({feature_sql})"


_RULED_PARTS_CTE = ",".join([FINALS_CTE, PARTS_CTE, RECONCILED_CTE]) + """,
ruled AS (
  SELECT wonbu_no,
    coalesce(min(CASE WHEN buwi_fg = '8' AND janghae_grade <> '00' THEN janghae_grade END), '00') AS buwi_8,
    coalesce(min(CASE WHEN buwi_fg = '9' AND janghae_grade <> '00' THEN janghae_grade END), '00') AS buwi_9,
    coalesce(min(CASE WHEN buwi_fg = '10' AND janghae_grade <> '00' THEN janghae_grade END), '00') AS buwi_10
  FROM reconciled GROUP BY wonbu_no
),
ruled_sorted AS (
  SELECT *, list_sort(list_filter([TRY_CAST(buwi_8 AS INT), TRY_CAST(buwi_9 AS INT), TRY_CAST(buwi_10 AS INT)],
                                  lambda x: x BETWEEN 1 AND 13)) AS r
  FROM ruled
),
rule AS (
  SELECT wonbu_no, buwi_8, buwi_9, buwi_10,
    CASE
      WHEN len(r) = 0 THEN CASE WHEN '14' IN (buwi_8, buwi_9, buwi_10) THEN '14' ELSE '00' END
      WHEN len(r) = 1 THEN lpad(CAST(r[1] AS VARCHAR), 2, '0')
      WHEN r[2] <= 5 THEN lpad(CAST(greatest(1, r[1] - 3) AS VARCHAR), 2, '0')
      WHEN r[2] <= 8 THEN lpad(CAST(greatest(1, r[1] - 2) AS VARCHAR), 2, '0')
      ELSE lpad(CAST(greatest(1, r[1] - 1) AS VARCHAR), 2, '0')
    END AS final_grade
  FROM ruled_sorted
)"""

FINAL_GRADE_RULE_SQL = "WITH " + _RULED_PARTS_CTE + "\nSELECT * FROM rule"

_FIXED_SCORES_CTE = _wrap(CLAIM_FEATURES_GRADING_SQL, "g") + """,
s AS (
  SELECT wonbu_no, CAST(sangbyeong_nunique + 1 AS DOUBLE) AS s00, coalesce(suga_cd_count, 0) + 1 AS s12,
         coalesce(exam_cd_count, 0) + 1 AS s14
  FROM g
),
scored AS (
  SELECT wonbu_no,
    CASE WHEN s00 >= s12 AND s00 >= s14 THEN '00' WHEN s12 >= s14 THEN '12' ELSE '14' END AS predicted,
    MAP {'00': s00 / (s00 + s12 + s14), '12': s12 / (s00 + s12 + s14), '14': s14 / (s00 + s12 + s14)}
      AS probabilities
  FROM s
)"""

FIXED_MODEL_SCORING_SQL = "WITH " + _FIXED_SCORES_CTE + "\nSELECT * FROM scored"

MARGIN_DEMOTION_SQL = "WITH " + _FIXED_SCORES_CTE + """
SELECT wonbu_no, predicted,
  CASE WHEN predicted = '14' AND coalesce(probabilities['14'], 0) - coalesce(probabilities['00'], 0) < 0.5
       THEN '00' ELSE predicted END AS grade
FROM scored"""

GATED_PART_SCORING_SQL = "WITH " + _wrap(CLAIM_FEATURES_ALARM_SQL, "a") + """,
items AS (SELECT *, coalesce(string_split(main_sanghae_buwi_cd, ', '), []) AS it,
                 CASE WHEN yoyang_ilsu >= 90 THEN 'Y' ELSE 'N' END AS gate FROM a)
SELECT wonbu_no, gate,
  CASE WHEN gate = 'Y' AND list_has_any(it, ['05', '08', '09']) THEN '12' ELSE '00' END AS buwi_8,
  CASE WHEN gate = 'Y' AND list_has_any(it, ['06', '07']) THEN '13' ELSE '00' END AS buwi_9,
  CASE WHEN gate = 'Y' AND list_has_any(it, ['10', '11', '12']) THEN '14' ELSE '00' END AS buwi_10
FROM items"""

INVALID_GRADE_CODES_REPORT_SQL = """
SELECT t AS table_name, janghae_grade, count(*) AS rows, count(DISTINCT wonbu_no) AS claims FROM (
  SELECT 'physician_opinions' AS t, wonbu_no, janghae_grade FROM physician_opinions
  UNION ALL SELECT 'final_rulings', wonbu_no, janghae_grade FROM final_rulings
  UNION ALL SELECT 'part_rulings', wonbu_no, janghae_grade FROM part_rulings
) x
WHERE janghae_grade IS NOT NULL AND janghae_grade NOT IN (SELECT janhgae_grade FROM grade_codes)
GROUP BY t, janghae_grade"""

_WELL_FORMED = ("(regexp_full_match(v, '[0-9]{8}') AND try_strptime(v, '%Y%m%d') IS NOT NULL "
                "AND strftime(try_strptime(v, '%Y%m%d'), '%Y%m%d') = v AND TRY_CAST(substr(v, 1, 4) AS INT) >= 1900)")

MALFORMED_DATE_TEXTS_SQL = f"""
SELECT c AS column_name, v AS value, count(*) AS rows FROM (
  SELECT 'exams.jinryo_from_dt' AS c, jinryo_from_dt AS v FROM exams
  UNION ALL SELECT 'braces.jy_dt', jy_dt FROM braces
  UNION ALL SELECT 'final_rulings.chiyu_dt', chiyu_dt FROM final_rulings
) x
WHERE v IS NOT NULL AND NOT coalesce({_WELL_FORMED}, false)
GROUP BY c, v"""


def _duplicates(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, wonbu_no, count(*) AS rows, "
            f"count(DISTINCT t) AS distinct_rows FROM (SELECT wonbu_no, {table} AS t FROM {table}) "
            f"GROUP BY wonbu_no HAVING count(*) > 1")


DUPLICATE_CLAIM_ROWS_SQL = "\nUNION ALL\n".join(
    _duplicates(t) for t in ["claim_master", "care_records", "care_endings", "final_rulings"])


def _orphans(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE wonbu_no NOT IN (SELECT wonbu_no FROM claim_master)) AS orphan_rows, "
            f"count(DISTINCT wonbu_no) FILTER (WHERE wonbu_no NOT IN (SELECT wonbu_no FROM claim_master)) "
            f"AS orphan_claims FROM {table}")


ORPHAN_DETAIL_ROWS_SQL = "\nUNION ALL\n".join(_orphans(t) for t in [
    "care_records", "physician_opinions", "care_endings", "diagnoses", "surgeries", "exams", "braces",
    "final_rulings", "part_rulings"])

_CARE_PAIRS_CTE = FINALS_CTE + """,
care_pairs AS (
  SELECT f.janghae_grade, f.wonbu_no, c.yoyang_ilsu
  FROM finals f JOIN care_records c ON f.wonbu_no = c.wonbu_no WHERE c.yoyang_ilsu IS NOT NULL
)"""

CARE_DAYS_BY_FINAL_GRADE_SQL = "WITH " + _CARE_PAIRS_CTE + """
SELECT janghae_grade, count(*) AS pairs, count(DISTINCT wonbu_no) AS claims, min(yoyang_ilsu) AS min_days,
       max(yoyang_ilsu) AS max_days, avg(yoyang_ilsu) AS mean_days
FROM care_pairs GROUP BY janghae_grade"""

CARE_DAYS_QUANTILES_BY_GRADE_SQL = "WITH " + _CARE_PAIRS_CTE + """,
ranked AS (
  SELECT janghae_grade, yoyang_ilsu, row_number() OVER (PARTITION BY janghae_grade ORDER BY yoyang_ilsu) AS rk,
         count(*) OVER (PARTITION BY janghae_grade) AS n
  FROM care_pairs
)
SELECT janghae_grade, max(n) AS pairs,
       min(yoyang_ilsu) FILTER (WHERE rk >= ceil(n * 0.5)) AS p50,
       min(yoyang_ilsu) FILTER (WHERE rk >= ceil(n * 0.9)) AS p90
FROM ranked GROUP BY janghae_grade"""

FREQUENT_DIAGNOSIS_CODES_SQL = """
WITH d AS (SELECT sangbyeong_cd FROM diagnoses WHERE seungin_fg = '3' AND sangbyeong_cd IS NOT NULL)
SELECT sangbyeong_cd, count(*) / (SELECT count(*) FROM d) AS share FROM d GROUP BY sangbyeong_cd
HAVING count(*) / (SELECT count(*) FROM d) >= 0.01"""

DIAGNOSIS_CODE_HIERARCHY_COUNTS_SQL = "WITH " + DIAGNOSES_CTE + """
SELECT level, prefix, count(*) AS rows, count(DISTINCT wonbu_no) AS claims FROM (
  SELECT 1 AS level, substr(code, 1, 1) AS prefix, wonbu_no FROM diag_rows
  UNION ALL SELECT 2, substr(code, 1, 2), wonbu_no FROM diag_rows
  UNION ALL SELECT 3, substr(code, 1, 3), wonbu_no FROM diag_rows
) x GROUP BY level, prefix"""

CLAIMS_PER_SITE_SQL = "WITH " + DIAGNOSES_CTE + "," + FINALS_CTE + """
SELECT d.sanghae_buwi_cd AS site, f.final_janghae_grade_yn, count(DISTINCT d.wonbu_no) AS claims
FROM diag_rows d JOIN finals f ON d.wonbu_no = f.wonbu_no
WHERE d.sanghae_buwi_cd IS NOT NULL
GROUP BY d.sanghae_buwi_cd, f.final_janghae_grade_yn"""

OPINION_VS_RULING_AGREEMENT_SQL = "WITH " + FINALS_CTE + """
SELECT coalesce(substr(o.janghae_grade, 1, 2), '00') AS opinion_grade, f.janghae_grade AS ruled_grade,
       count(*) AS pairs, count(DISTINCT o.wonbu_no) AS claims
FROM physician_opinions o JOIN finals f ON o.wonbu_no = f.wonbu_no
GROUP BY 1, 2"""

GRADE_RULE_AGREEMENT_SQL = "WITH " + _RULED_PARTS_CTE + """
SELECT r.final_grade AS rule_grade, f.janghae_grade AS ruled_grade, count(*) AS pairs,
       count(DISTINCT r.wonbu_no) AS claims
FROM rule r JOIN finals f ON r.wonbu_no = f.wonbu_no
GROUP BY 1, 2"""

PART_LABEL_DISTRIBUTION_SQL = "WITH " + ",".join([FINALS_CTE, PARTS_CTE, RECONCILED_CTE]) + """
SELECT buwi_fg, janghae_grade, count(*) AS rows, count(DISTINCT wonbu_no) AS claims
FROM reconciled GROUP BY buwi_fg, janghae_grade"""

SURGERY_RATE_BY_PART_GRADE_SQL = "WITH " + ",".join([FINALS_CTE, PARTS_CTE, RECONCILED_CTE]) + """
SELECT buwi_fg, janghae_grade, count(DISTINCT wonbu_no) AS claims,
       count(DISTINCT wonbu_no) FILTER (WHERE wonbu_no IN (SELECT wonbu_no FROM surgeries WHERE suga_cd IS NOT NULL))
         AS with_surgery,
       count(DISTINCT wonbu_no) FILTER (WHERE wonbu_no IN (SELECT wonbu_no FROM surgeries WHERE suga_cd IS NOT NULL))
         / count(DISTINCT wonbu_no) AS rate
FROM reconciled WHERE buwi_fg IN ('8', '9', '10') GROUP BY buwi_fg, janghae_grade"""

LATEST_OPINION_PER_CLAIM_SQL = """
WITH d AS (SELECT DISTINCT wonbu_no, janghae_grade, juchiui_sogyeon, last_change_ilsi, loaded_at FROM physician_opinions),
r AS (
  SELECT *, row_number() OVER (PARTITION BY wonbu_no ORDER BY last_change_ilsi DESC NULLS LAST,
           loaded_at DESC NULLS LAST, janghae_grade COLLATE "C" DESC NULLS LAST,
           juchiui_sogyeon COLLATE "C" DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY wonbu_no) AS opinions
  FROM d
)
SELECT wonbu_no, janghae_grade, juchiui_sogyeon, last_change_ilsi, loaded_at, opinions FROM r WHERE rn = 1"""

COHORT_SIZES_BY_DAY_SQL = """
SELECT 'grading' AS cohort, last_change_ilsi AS day, count(*) AS rows, count(DISTINCT wonbu_no) AS claims
FROM physician_opinions GROUP BY last_change_ilsi
UNION ALL
SELECT 'alarm', last_change_ilsi, count(*), count(DISTINCT wonbu_no) FROM care_endings GROUP BY last_change_ilsi
UNION ALL
SELECT 'training', last_change_ilsi, count(*), count(DISTINCT wonbu_no) FROM final_rulings GROUP BY last_change_ilsi"""

PART_RULING_REJECTS_SQL = """
WITH flagged AS (
  SELECT p.*, coalesce(janghae_grade, '0000') IN (SELECT janhgae_grade FROM grade_codes) AS listed,
         substr(coalesce(janghae_grade, '0000'), 1, 2) AS g2
  FROM part_rulings p
)
SELECT wonbu_no, janghae_grade, grade_sanjeng_fg, buwi_fg, jwau_fg,
  CASE WHEN grade_sanjeng_fg IS NOT DISTINCT FROM '4' THEN 'adjusted'
       WHEN NOT listed THEN 'unlisted_grade'
       WHEN g2 <> '00' AND buwi_fg IS NULL THEN 'graded_without_part'
       ELSE 'side_on_part_3_to_8' END AS reason
FROM flagged
WHERE grade_sanjeng_fg IS NOT DISTINCT FROM '4' OR NOT listed OR (g2 <> '00' AND buwi_fg IS NULL)
   OR coalesce(buwi_fg IN ('3', '4', '5', '6', '7', '8') AND jwau_fg IS NOT NULL, false)"""

RULED_GRADES_BY_DAY_SQL = "WITH " + FINALS_CTE + """
SELECT last_change_ilsi AS day, janghae_grade, count(*) AS rulings, count(DISTINCT wonbu_no) AS claims
FROM finals GROUP BY last_change_ilsi, janghae_grade"""
