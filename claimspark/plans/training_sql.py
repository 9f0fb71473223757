"""Reference SQL (DuckDB dialect) for the deterministic parts of the training-set job.

The part tables draw negatives at random, so only their inputs are stated here: the part-grade
pivot, the negative counts per site, the budgets, the quotas and the gate table.
"""

from claimspark.plans.features_sql import TRAINING_FEATURES_CTE

_PARTS = [str(p) for p in range(1, 11)]
_PART_LIST = ", ".join(f"'{p}'" for p in _PARTS)
_SITE_LIST = ", ".join(f"('{s:02d}')" for s in range(1, 21)) + ", ('99')"


def _pivot_cte() -> str:
    per_part = ",\n".join(
        f"pv_{p} AS (SELECT k.wonbu_no, coalesce(g.janghae_grade, '00') AS g FROM pv_keys k "
        f"LEFT JOIN pv_grades g ON k.wonbu_no = g.wonbu_no AND g.buwi_fg = '{p}')"
        for p in _PARTS)
    columns = ", ".join(f"pv_{p}.g AS buwi_{p}" for p in _PARTS)
    joins = " ".join(f"JOIN pv_{p} ON k.wonbu_no = pv_{p}.wonbu_no" for p in _PARTS)
    return f"""
pv_grades AS (
  SELECT DISTINCT wonbu_no, buwi_fg, janghae_grade FROM reconciled
  WHERE buwi_fg IN ({_PART_LIST}) AND wonbu_no IN (SELECT wonbu_no FROM common_claims)
),
pv_keys AS (SELECT wonbu_no FROM features UNION SELECT wonbu_no FROM pv_grades),
{per_part},
part_pivot AS (SELECT k.wonbu_no, {columns} FROM pv_keys k {joins})"""


GATE_SET_CTE = """
gate_set AS (
  SELECT f.wonbu_no, f.age, f.yoyang_ilsu, f.sangbyeong_nunique, f.ipwon_biyul, f.suga_cd_count, f.exam_cd_count,
         f.sex, f.jaehaebalsaeng_hyeongtae_fg_cd, f.code_nm, f.jongsaja_jiwi_cd, f.gy_hyeongtae_cd, f.jikjong_cd,
         f.sanghae_buwi_cd, f.sangbyeong_cd, f.sangse_sangbyeong_nm, f.sangbyeong_cd_major, f.sangbyeong_cd_middle,
         f.sangbyeong_cd_small, f.main_sanghae_buwi_cd, f.main_sangbyeong_cd, f.main_sangse_sangbyeong_nm,
         f.main_sangbyeong_cd_middle, f.main_sangbyeong_cd_small, f.jaehae_wonin, f.suga_cd, f.exam_cd, f.bojogi_cd,
         r.final_janghae_grade_yn
  FROM features f JOIN finals r ON f.wonbu_no = r.wonbu_no
)"""

NEGATIVES_CTE = f"""
sites AS (SELECT * FROM (VALUES {_SITE_LIST}) AS t(site)),
negatives AS (
  SELECT s.site, CAST(count(DISTINCT g.wonbu_no) AS BIGINT) AS negatives
  FROM sites s LEFT JOIN (SELECT * FROM gate_set WHERE final_janghae_grade_yn = 'N') g
    ON list_contains(string_split(g.sanghae_buwi_cd, ', '), s.site)
  GROUP BY s.site
)"""

BUDGET_CTE = """
budgets AS (
  SELECT p.buwi_fg, CAST(p.graded AS BIGINT) AS graded, CAST(floor(p.graded * 0.05) AS BIGINT) AS budget
  FROM (
    SELECT '8' AS buwi_fg, count(DISTINCT CASE WHEN buwi_8 <> '00' THEN wonbu_no END) AS graded FROM part_pivot
    UNION ALL SELECT '9', count(DISTINCT CASE WHEN buwi_9 <> '00' THEN wonbu_no END) FROM part_pivot
    UNION ALL SELECT '10', count(DISTINCT CASE WHEN buwi_10 <> '00' THEN wonbu_no END) FROM part_pivot
  ) p
)"""

QUOTAS_CTE = """
related_sites AS (
  SELECT * FROM (VALUES ('8', '05'), ('8', '08'), ('8', '09'), ('9', '06'), ('9', '07'),
                        ('10', '10'), ('10', '11'), ('10', '12')) AS t(buwi_fg, site)
),
quota_rows AS (
  SELECT b.buwi_fg, n.site, (r.site IS NOT NULL) AS related, n.negatives, b.budget
  FROM budgets b CROSS JOIN negatives n
  LEFT JOIN related_sites r ON r.buwi_fg = b.buwi_fg AND r.site = n.site
),
quotas AS (
  SELECT buwi_fg, site, related, negatives, budget,
         CAST(CASE WHEN sum(negatives) OVER (PARTITION BY buwi_fg, related) = 0 THEN 0
                   ELSE round_even(CAST(negatives AS DOUBLE) / sum(negatives) OVER (PARTITION BY buwi_fg, related)
                                   * budget, 0) END AS BIGINT) AS quota
  FROM quota_rows
)"""

TRAINING_CTES = "WITH " + TRAINING_FEATURES_CTE + "," + _pivot_cte() + "," + GATE_SET_CTE

PIVOT_PART_GRADES_SQL = TRAINING_CTES + "\nSELECT * FROM part_pivot"

TRAINING_GATE_SET_SQL = TRAINING_CTES + "\nSELECT * FROM gate_set"

NEGATIVES_PER_SITE_SQL = TRAINING_CTES + "," + NEGATIVES_CTE + "\nSELECT * FROM negatives"

PART_SAMPLE_BUDGET_SQL = TRAINING_CTES + "," + BUDGET_CTE + "\nSELECT * FROM budgets"

SITE_QUOTAS_SQL = (TRAINING_CTES + "," + NEGATIVES_CTE + "," + BUDGET_CTE + "," + QUOTAS_CTE
                   + "\nSELECT * FROM quotas")
