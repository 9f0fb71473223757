"""Reference SQL (DuckDB dialect) for the cleaning and feature jobs, over views named after the tables.

Each constant states what one job returns at its default parameters; the test suite runs it
in DuckDB and compares it with the Spark job. Shared fragments are common table
expressions that later constants reuse.
"""

# Cleaned final rulings: two-character grade and yes/no label.
FINALS_CTE = """
finals AS (
  SELECT wonbu_no, substr(coalesce(janghae_grade, '0000'), 1, 2) AS janghae_grade,
         CASE WHEN substr(coalesce(janghae_grade, '0000'), 1, 2) = '00' THEN 'N' ELSE 'Y' END AS final_janghae_grade_yn,
         last_change_ilsi
  FROM final_rulings
  WHERE grade_sanjeng_fg IS DISTINCT FROM '3'
    AND (chiyu_dt IS NULL OR (regexp_full_match(chiyu_dt, '[0-9]+') AND TRY_CAST(chiyu_dt AS DOUBLE) >= 20080701))
    AND coalesce(janghae_grade, '0000') IN (SELECT janhgae_grade FROM grade_codes)
)"""

# Cleaned part rulings.
PARTS_CTE = """
parts AS (
  SELECT wonbu_no, substr(coalesce(janghae_grade, '0000'), 1, 2) AS janghae_grade, grade_sanjeng_fg, buwi_fg, jwau_fg
  FROM part_rulings
  WHERE grade_sanjeng_fg IS DISTINCT FROM '4'
    AND coalesce(janghae_grade, '0000') IN (SELECT janhgae_grade FROM grade_codes)
    AND NOT coalesce(substr(coalesce(janghae_grade, '0000'), 1, 2) <> '00' AND buwi_fg IS NULL, false)
    AND NOT coalesce(buwi_fg IN ('3', '4', '5', '6', '7', '8') AND jwau_fg IS NOT NULL, false)
)"""

# Part rulings reconciled with the final rulings (needs FINALS_CTE and PARTS_CTE).
RECONCILED_CTE = """
final_flags AS (
  SELECT wonbu_no, max(CASE WHEN janghae_grade <> '00' THEN 1 ELSE 0 END) AS disabled,
         max(CASE WHEN janghae_grade = '00' THEN 1 ELSE 0 END) AS not_disabled
  FROM finals GROUP BY wonbu_no
),
reconciled AS (
  SELECT p.wonbu_no, p.janghae_grade, p.grade_sanjeng_fg, p.buwi_fg, p.jwau_fg
  FROM parts p LEFT JOIN final_flags f ON p.wonbu_no = f.wonbu_no
  WHERE NOT ((coalesce(f.disabled, 0) = 1 AND p.janghae_grade = '00' AND p.buwi_fg IS NULL)
          OR (coalesce(f.not_disabled, 0) = 1 AND p.janghae_grade <> '00'))
)"""

NEW_CLAIMS_CTE = """
new_claims AS (
  SELECT wonbu_no FROM final_rulings GROUP BY wonbu_no HAVING min(last_change_ilsi) > DATE '2024-12-31'
)"""

# Training cohort (needs FINALS_CTE, PARTS_CTE, RECONCILED_CTE, NEW_CLAIMS_CTE).
COMMON_CLAIMS_CTE = """
common_claims AS (
  SELECT wonbu_no FROM new_claims
  WHERE wonbu_no IN (SELECT wonbu_no FROM claim_master WHERE age > 0 AND age < 100)
    AND wonbu_no IN (SELECT wonbu_no FROM care_records WHERE yoyang_jung_samang IS DISTINCT FROM 'Y' AND yoyang_ilsu > 0)
    AND wonbu_no IN (SELECT wonbu_no FROM finals)
    AND wonbu_no IN (SELECT wonbu_no FROM reconciled)
)"""

DIAGNOSES_CTE = """
diag_kept AS (
  SELECT wonbu_no, sangbyeong_fg, sanghae_buwi_cd,
         CASE WHEN bojeong_sangbyeong_cd IS NOT NULL THEN bojeong_sangbyeong_cd ELSE sangbyeong_cd END AS code,
         CASE WHEN bojeong_sangbyeong_cd IS NOT NULL THEN bojeong_sangse_sangbyeong_nm ELSE sangse_sangbyeong_nm END AS nm
  FROM diagnoses WHERE seungin_fg = '3'
),
diag_rows AS (
  SELECT *, substr(code, 1, 1) AS major, substr(code, 1, 2) AS middle, substr(code, 1, 3) AS small,
         row_number() OVER (PARTITION BY wonbu_no ORDER BY sanghae_buwi_cd NULLS LAST, sangbyeong_fg NULLS LAST,
                            code NULLS LAST, nm NULLS LAST) AS rn
  FROM diag_kept WHERE code IS NOT NULL
)"""

DIAGNOSIS_LISTS_CTE = DIAGNOSES_CTE + """,
diag_entries AS (
  SELECT wonbu_no, 'sanghae_buwi_cd' AS l, sanghae_buwi_cd AS v, rn FROM diag_rows WHERE sanghae_buwi_cd IS NOT NULL
  UNION ALL SELECT wonbu_no, 'sangbyeong_cd', code, rn FROM diag_rows
  UNION ALL SELECT wonbu_no, 'sangse_sangbyeong_nm', coalesce(nm, 'None'), rn FROM diag_rows
  UNION ALL SELECT wonbu_no, 'sangbyeong_cd_major', major, rn FROM diag_rows
  UNION ALL SELECT wonbu_no, 'sangbyeong_cd_middle', middle, rn FROM diag_rows
  UNION ALL SELECT wonbu_no, 'sangbyeong_cd_small', small, rn FROM diag_rows
  UNION ALL SELECT wonbu_no, 'main_sanghae_buwi_cd', coalesce(sanghae_buwi_cd, 'None'), rn FROM diag_rows WHERE sangbyeong_fg = '1'
  UNION ALL SELECT wonbu_no, 'main_sangbyeong_cd', code, rn FROM diag_rows WHERE sangbyeong_fg = '1'
  UNION ALL SELECT wonbu_no, 'main_sangse_sangbyeong_nm', coalesce(nm, 'None'), rn FROM diag_rows WHERE sangbyeong_fg = '1'
  UNION ALL SELECT wonbu_no, 'main_sangbyeong_cd_major', major, rn FROM diag_rows WHERE sangbyeong_fg = '1'
  UNION ALL SELECT wonbu_no, 'main_sangbyeong_cd_middle', middle, rn FROM diag_rows WHERE sangbyeong_fg = '1'
  UNION ALL SELECT wonbu_no, 'main_sangbyeong_cd_small', small, rn FROM diag_rows WHERE sangbyeong_fg = '1'
),
diag_firsts AS (SELECT wonbu_no, l, v, min(rn) AS rn FROM diag_entries GROUP BY wonbu_no, l, v),
diag_strings AS (
  SELECT wonbu_no, l, string_agg(v, ', ' ORDER BY rn) AS s, count(*) AS n FROM diag_firsts GROUP BY wonbu_no, l
),
diag_lists AS (
  SELECT k.wonbu_no,
         CAST(coalesce(max(CASE WHEN l = 'sangbyeong_cd' THEN n END), 0) AS INTEGER) AS sangbyeong_nunique,
         max(CASE WHEN l = 'sanghae_buwi_cd' THEN s END) AS sanghae_buwi_cd,
         max(CASE WHEN l = 'sangbyeong_cd' THEN s END) AS sangbyeong_cd,
         max(CASE WHEN l = 'sangse_sangbyeong_nm' THEN s END) AS sangse_sangbyeong_nm,
         max(CASE WHEN l = 'sangbyeong_cd_major' THEN s END) AS sangbyeong_cd_major,
         max(CASE WHEN l = 'sangbyeong_cd_middle' THEN s END) AS sangbyeong_cd_middle,
         max(CASE WHEN l = 'sangbyeong_cd_small' THEN s END) AS sangbyeong_cd_small,
         max(CASE WHEN l = 'main_sanghae_buwi_cd' THEN s END) AS main_sanghae_buwi_cd,
         max(CASE WHEN l = 'main_sangbyeong_cd' THEN s END) AS main_sangbyeong_cd,
         max(CASE WHEN l = 'main_sangse_sangbyeong_nm' THEN s END) AS main_sangse_sangbyeong_nm,
         max(CASE WHEN l = 'main_sangbyeong_cd_major' THEN s END) AS main_sangbyeong_cd_major,
         max(CASE WHEN l = 'main_sangbyeong_cd_middle' THEN s END) AS main_sangbyeong_cd_middle,
         max(CASE WHEN l = 'main_sangbyeong_cd_small' THEN s END) AS main_sangbyeong_cd_small
  FROM (SELECT DISTINCT wonbu_no FROM diag_rows) k LEFT JOIN diag_strings d ON k.wonbu_no = d.wonbu_no
  GROUP BY k.wonbu_no
)"""


def _treatment_cte(dated: bool) -> str:
    exam_date = " AND length(jinryo_from_dt) = 8" if dated else ""
    brace_date = " AND length(jy_dt) = 8" if dated else ""
    return f"""
t_s AS (SELECT wonbu_no, suga_cd FROM surgeries WHERE suga_cd IS NOT NULL),
t_e AS (SELECT wonbu_no, suga_cd FROM exams WHERE suga_cd IS NOT NULL AND seungin_fg = '3'{exam_date}),
t_b AS (SELECT wonbu_no, suga_cd FROM braces WHERE suga_cd IS NOT NULL{brace_date}),
t_sa AS (SELECT wonbu_no, CAST(count(*) AS DOUBLE) AS n, string_agg(DISTINCT suga_cd, ', ' ORDER BY suga_cd) AS l
         FROM t_s GROUP BY wonbu_no),
t_ea AS (SELECT wonbu_no, CAST(count(*) AS DOUBLE) AS n, string_agg(DISTINCT suga_cd, ', ' ORDER BY suga_cd) AS l
         FROM t_e GROUP BY wonbu_no),
t_ba AS (SELECT wonbu_no, string_agg(DISTINCT suga_cd, ', ' ORDER BY suga_cd) AS l FROM t_b GROUP BY wonbu_no),
treat AS (
  SELECT k.wonbu_no, t_sa.n AS suga_cd_count, t_ea.n AS exam_cd_count, t_sa.l AS suga_cd, t_ea.l AS exam_cd,
         t_ba.l AS bojogi_cd
  FROM (SELECT wonbu_no FROM t_s UNION SELECT wonbu_no FROM t_e UNION SELECT wonbu_no FROM t_b) k
  LEFT JOIN t_sa ON k.wonbu_no = t_sa.wonbu_no
  LEFT JOIN t_ea ON k.wonbu_no = t_ea.wonbu_no
  LEFT JOIN t_ba ON k.wonbu_no = t_ba.wonbu_no
)"""


TREATMENT_SCORING_CTE = _treatment_cte(False)
TREATMENT_TRAINING_CTE = _treatment_cte(True)

_FEATURE_SELECT = """
  m.wonbu_no, {age} AS age, {days} AS yoyang_ilsu, coalesce(d.sangbyeong_nunique, 0) AS sangbyeong_nunique,
  CASE WHEN isnan(c.ipwon_biyul) THEN NULL WHEN c.ipwon_biyul > 1 THEN 1.0 ELSE c.ipwon_biyul END AS ipwon_biyul,
  t.suga_cd_count, t.exam_cd_count, m.sex, m.jaehaebalsaeng_hyeongtae_fg_cd, m.code_nm, m.geunroja_fg,
  m.jongsaja_jiwi_cd, m.gy_hyeongtae_cd, m.jikjong_cd, d.sanghae_buwi_cd, d.sangbyeong_cd, d.sangse_sangbyeong_nm,
  d.sangbyeong_cd_major, d.sangbyeong_cd_middle, d.sangbyeong_cd_small, d.main_sanghae_buwi_cd,
  d.main_sangbyeong_cd, d.main_sangse_sangbyeong_nm, d.main_sangbyeong_cd_major, d.main_sangbyeong_cd_middle,
  d.main_sangbyeong_cd_small, m.jaehae_wonin, m.gyotongsago_yn, t.suga_cd, t.exam_cd, t.bojogi_cd"""

_SCORING_SELECT = _FEATURE_SELECT.format(age="coalesce(m.age, 1)", days="coalesce(c.yoyang_ilsu, 1)")
_TRAINING_SELECT = _FEATURE_SELECT.format(age="m.age", days="c.yoyang_ilsu")
_OPINION_SELECT = """,
  o.juchiui_sogyeon, substr(o.janghae_grade, 1, 2) AS janghae_grade, o.janghae_grade AS janghae_grade_old"""

DIAGNOSIS_LISTS_SQL = "WITH " + DIAGNOSIS_LISTS_CTE + "\nSELECT * FROM diag_lists"

TREATMENT_LISTS_SQL = "WITH " + TREATMENT_SCORING_CTE + "\nSELECT * FROM treat"

CLAIM_FEATURES_GRADING_SQL = "WITH " + DIAGNOSIS_LISTS_CTE + "," + TREATMENT_SCORING_CTE + """
SELECT""" + _SCORING_SELECT + _OPINION_SELECT + """
FROM claim_master m
JOIN care_records c ON m.wonbu_no = c.wonbu_no
JOIN (SELECT * FROM physician_opinions WHERE last_change_ilsi = DATE '2025-01-01') o ON m.wonbu_no = o.wonbu_no
LEFT JOIN diag_lists d ON m.wonbu_no = d.wonbu_no
LEFT JOIN treat t ON m.wonbu_no = t.wonbu_no"""

CLAIM_FEATURES_ALARM_SQL = "WITH " + DIAGNOSIS_LISTS_CTE + "," + TREATMENT_SCORING_CTE + """
SELECT""" + _SCORING_SELECT + """
FROM claim_master m
JOIN care_records c ON m.wonbu_no = c.wonbu_no
LEFT JOIN diag_lists d ON m.wonbu_no = d.wonbu_no
LEFT JOIN treat t ON m.wonbu_no = t.wonbu_no
WHERE m.wonbu_no IN (SELECT wonbu_no FROM care_endings WHERE last_change_ilsi = DATE '2025-01-01')"""

CLAIM_FEATURE_SNAPSHOT_SQL = "WITH " + DIAGNOSIS_LISTS_CTE + "," + TREATMENT_SCORING_CTE + """
SELECT""" + _SCORING_SELECT + """
FROM claim_master m
JOIN care_records c ON m.wonbu_no = c.wonbu_no
LEFT JOIN diag_lists d ON m.wonbu_no = d.wonbu_no
LEFT JOIN treat t ON m.wonbu_no = t.wonbu_no"""

# Training feature rows (reused by the training-set SQL as the ``features`` CTE).
TRAINING_FEATURES_CTE = ",".join([
    FINALS_CTE, PARTS_CTE, RECONCILED_CTE, NEW_CLAIMS_CTE, COMMON_CLAIMS_CTE, DIAGNOSIS_LISTS_CTE,
    TREATMENT_TRAINING_CTE,
]) + """,
features AS (
  SELECT""" + _TRAINING_SELECT + _OPINION_SELECT + """
  FROM (SELECT * FROM claim_master WHERE age > 0 AND age < 100) m
  JOIN (SELECT * FROM care_records WHERE yoyang_jung_samang IS DISTINCT FROM 'Y' AND yoyang_ilsu > 0) c
    ON m.wonbu_no = c.wonbu_no
  JOIN physician_opinions o ON m.wonbu_no = o.wonbu_no
  LEFT JOIN diag_lists d ON m.wonbu_no = d.wonbu_no
  LEFT JOIN treat t ON m.wonbu_no = t.wonbu_no
  WHERE m.wonbu_no IN (SELECT wonbu_no FROM common_claims)
)"""

CLAIM_FEATURES_TRAINING_SQL = "WITH " + TRAINING_FEATURES_CTE + "\nSELECT * FROM features"

CLEAN_DIAGNOSES_SQL = "WITH " + DIAGNOSES_CTE + """
SELECT wonbu_no, sangbyeong_fg, sanghae_buwi_cd, code AS sangbyeong_cd, nm AS sangse_sangbyeong_nm,
       major AS sangbyeong_cd_major, middle AS sangbyeong_cd_middle, small AS sangbyeong_cd_small
FROM diag_rows"""

CLEAN_EXAMS_AND_BRACES_SQL = """
SELECT 'exam' AS kind, wonbu_no, suga_cd, jinryo_from_dt AS date_text FROM exams
WHERE suga_cd IS NOT NULL AND seungin_fg = '3' AND length(jinryo_from_dt) = 8
UNION ALL
SELECT 'brace', wonbu_no, suga_cd, jy_dt FROM braces WHERE suga_cd IS NOT NULL AND length(jy_dt) = 8"""

CLEAN_CLAIM_MASTER_SQL = "SELECT * FROM claim_master WHERE age > 0 AND age < 100"

CLEAN_CARE_RECORDS_SQL = """
SELECT wonbu_no, yoyang_ilsu,
       CASE WHEN isnan(ipwon_biyul) THEN NULL WHEN ipwon_biyul > 1 THEN 1.0 ELSE ipwon_biyul END AS ipwon_biyul
FROM care_records WHERE yoyang_jung_samang IS DISTINCT FROM 'Y' AND yoyang_ilsu > 0"""

SCAN_OPINIONS_CHANGED_ON_SQL = "SELECT * FROM physician_opinions WHERE last_change_ilsi = DATE '2025-01-01'"

SCAN_RULINGS_CHANGED_SINCE_SQL = "SELECT DISTINCT wonbu_no FROM final_rulings WHERE last_change_ilsi > DATE '2024-12-31'"

LATEST_OPINION_BATCH_SQL = """
SELECT * FROM physician_opinions WHERE last_change_ilsi = (SELECT max(last_change_ilsi) FROM physician_opinions)"""

NEW_TRAINING_CLAIMS_SQL = "WITH " + NEW_CLAIMS_CTE + "\nSELECT * FROM new_claims"

COMMON_TRAINING_CLAIMS_SQL = "WITH " + ",".join(
    [FINALS_CTE, PARTS_CTE, RECONCILED_CTE, NEW_CLAIMS_CTE, COMMON_CLAIMS_CTE]) + "\nSELECT * FROM common_claims"

CLEAN_FINAL_RULINGS_SQL = "WITH " + FINALS_CTE + "\nSELECT * FROM finals"

CLEAN_PART_RULINGS_SQL = "WITH " + PARTS_CTE + "\nSELECT * FROM parts"

RECONCILE_PART_LABELS_SQL = "WITH " + ",".join([FINALS_CTE, PARTS_CTE, RECONCILED_CTE]) + "\nSELECT * FROM reconciled"
