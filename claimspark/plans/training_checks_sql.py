"""Reference SQL (DuckDB dialect) for the checks of the training data."""

from claimspark.plans.features_sql import CLAIM_FEATURE_SNAPSHOT_SQL, CLAIM_FEATURES_TRAINING_SQL, TRAINING_FEATURES_CTE
from claimspark.schemas import FEATURE_COLUMNS

TRAINING_CLAIM_AUDIT_SQL = "WITH " + TRAINING_FEATURES_CTE + """,
flags AS (
  SELECT wonbu_no,
         wonbu_no IN (SELECT wonbu_no FROM claim_master WHERE age > 0 AND age < 100) AS master_ok,
         wonbu_no IN (SELECT wonbu_no FROM care_records WHERE yoyang_jung_samang IS DISTINCT FROM 'Y' AND yoyang_ilsu > 0) AS care_ok,
         wonbu_no IN (SELECT wonbu_no FROM finals) AS final_ok,
         wonbu_no IN (SELECT wonbu_no FROM reconciled) AS parts_ok,
         wonbu_no IN (SELECT wonbu_no FROM physician_opinions) AS opinion_ok
  FROM new_claims
)
SELECT *, wonbu_no IN (SELECT wonbu_no FROM features) AS used FROM flags"""

# Per feature: the claims with a value on one side that the other side lacks.
TRAINING_SERVING_SKEW_SQL = (
    "WITH trained AS (" + CLAIM_FEATURES_TRAINING_SQL + "),\nserved AS (" + CLAIM_FEATURE_SNAPSHOT_SQL + """),
both_sides AS (SELECT wonbu_no FROM trained INTERSECT SELECT wonbu_no FROM served)
""" + "\nUNION ALL\n".join(f"""
SELECT '{c}' AS feature, (SELECT count(*) FROM both_sides) AS claims, count(DISTINCT wonbu_no) AS differing_claims
FROM ((SELECT wonbu_no, {c} FROM trained EXCEPT SELECT wonbu_no, {c} FROM served)
      UNION ALL (SELECT wonbu_no, {c} FROM served EXCEPT SELECT wonbu_no, {c} FROM trained))
WHERE wonbu_no IN (SELECT wonbu_no FROM both_sides)""" for c in FEATURE_COLUMNS[1:])
)
