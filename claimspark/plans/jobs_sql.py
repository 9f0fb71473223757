"""Reference SQL (DuckDB dialect) for the table jobs that have a fixed result."""

from claimspark.plans.features_sql import CLAIM_FEATURES_GRADING_SQL
from claimspark.schemas import PREDICTION_COLUMNS_GRADING

_EMPTY_COLUMNS = ", ".join(f"g.{c}" if c not in ("buwi_8", "buwi_9", "buwi_10", "final_janghae_grade",
                                                   "first_input_ilsi", "last_change_ilsi")
                           else (f"CAST(NULL AS VARCHAR) AS {c}" if c.startswith(("buwi", "final"))
                                 else f"DATE '2025-01-02' AS {c}")
                           for c in PREDICTION_COLUMNS_GRADING)

CREATE_PREDICTION_TABLES_SQL = ("SELECT " + _EMPTY_COLUMNS.replace("DATE '2025-01-02'", "CAST(NULL AS DATE)")
                                + " FROM (" + CLAIM_FEATURES_GRADING_SQL + ") g WHERE false")

APPEND_PREDICTION_ROWS_SQL = "SELECT " + _EMPTY_COLUMNS + " FROM (" + CLAIM_FEATURES_GRADING_SQL + ") g"

REPLAY_TRAINING_LOADS_SQL = """
WITH loaded AS (SELECT wonbu_no FROM final_rulings GROUP BY wonbu_no HAVING min(last_change_ilsi) <= DATE '2024-12-31'),
days AS (SELECT DISTINCT last_change_ilsi AS d FROM final_rulings WHERE last_change_ilsi > DATE '2024-12-31'),
ranked AS (SELECT d, CAST(row_number() OVER (ORDER BY d) AS INT) AS run_rank FROM days),
firsts AS (
  SELECT wonbu_no, min(last_change_ilsi) AS load_day FROM final_rulings
  WHERE last_change_ilsi > DATE '2024-12-31' AND wonbu_no NOT IN (SELECT wonbu_no FROM loaded)
  GROUP BY wonbu_no
)
SELECT f.wonbu_no, f.load_day, r.run_rank FROM firsts f JOIN ranked r ON f.load_day = r.d"""

LATE_OPINION_ARRIVALS_SQL = """
SELECT wonbu_no, last_change_ilsi, loaded_at,
       CAST(floor(epoch(loaded_at - (CAST(last_change_ilsi + 1 AS TIMESTAMP) + INTERVAL 6 HOUR)) / 3600) AS BIGINT)
         AS hours_late
FROM physician_opinions
WHERE loaded_at >= CAST(last_change_ilsi + 1 AS TIMESTAMP) + INTERVAL 6 HOUR"""

STREAM_ALARM_COHORT_COUNTS_SQL = """
SELECT last_change_ilsi, count(*) AS rows, count(DISTINCT wonbu_no) AS claims FROM care_endings GROUP BY last_change_ilsi"""

STREAM_NEW_TRAINING_CLAIMS_SQL = """
SELECT wonbu_no, min(last_change_ilsi) AS first_day FROM final_rulings GROUP BY wonbu_no
HAVING min(last_change_ilsi) > DATE '2024-12-31'"""

# Every opinion's grading feature row with its change date: the grading features over all days.
STREAM_GRADING_FEATURES_SQL = (CLAIM_FEATURES_GRADING_SQL
                               .replace("(SELECT * FROM physician_opinions WHERE last_change_ilsi = DATE '2025-01-01')",
                                        "physician_opinions")
                               .replace("o.janghae_grade AS janghae_grade_old",
                                        "o.janghae_grade AS janghae_grade_old, o.last_change_ilsi"))
