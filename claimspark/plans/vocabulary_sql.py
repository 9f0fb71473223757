"""Reference SQL (DuckDB dialect) for the vocabulary job, with the gate training set as the batch."""

from claimspark.functions.codes import EDGE_WHITESPACE
from claimspark.plans.training_sql import TRAINING_CTES
from claimspark.schemas import VOCABULARY_COLUMNS

_VALUES = "\n  UNION ALL ".join(
    f"SELECT {i} AS rank, '{c}' AS code_column, {c} AS v, wonbu_no FROM gate_set" for i, c in enumerate(VOCABULARY_COLUMNS))

TOKENS_CTE = TRAINING_CTES + f""",
col_values AS (
  {_VALUES}
),
col_tokens AS (
  SELECT DISTINCT regexp_replace(piece, '{EDGE_WHITESPACE}', '', 'g') AS token, rank, code_column, wonbu_no
  FROM (SELECT rank, code_column, wonbu_no, unnest(string_split(v, ',')) AS piece FROM col_values WHERE v IS NOT NULL)
),
first_tokens AS (
  SELECT token, arg_min(code_column, rank) AS code_column, min(rank) AS rank FROM col_tokens GROUP BY token
),
unseen AS (SELECT * FROM first_tokens WHERE token NOT IN (SELECT token FROM code_vocabulary))"""

EXTRACT_CODE_TOKENS_SQL = TOKENS_CTE + "\nSELECT token, code_column FROM first_tokens"

UNSEEN_CODE_TOKENS_SQL = TOKENS_CTE + "\nSELECT token, code_column FROM unseen"

EXTEND_VOCABULARY_SQL = TOKENS_CTE + """
SELECT token, CAST(token_id AS BIGINT) AS token_id, false AS added FROM code_vocabulary
UNION ALL
SELECT token, CAST((SELECT coalesce(max(token_id), -1) FROM code_vocabulary)
                   + row_number() OVER (ORDER BY rank, token COLLATE "C") AS BIGINT), true FROM unseen"""

VOCABULARY_COVERAGE_BY_COLUMN_SQL = TOKENS_CTE + """,
per_col AS (SELECT DISTINCT code_column, token FROM col_tokens),
cols AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}')" for c in VOCABULARY_COLUMNS) + """) AS t(code_column))
SELECT c.code_column, count(p.token) AS tokens,
       count(p.token) FILTER (WHERE p.token IN (SELECT token FROM code_vocabulary)) AS known
FROM cols c LEFT JOIN per_col p ON c.code_column = p.code_column GROUP BY c.code_column"""

REFRESH_VOCABULARY_SQL = TOKENS_CTE + """,
cols AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}')" for c in VOCABULARY_COLUMNS) + """) AS t(code_column))
SELECT c.code_column, count(u.token) AS tokens_added FROM cols c LEFT JOIN unseen u ON c.code_column = u.code_column
GROUP BY c.code_column
UNION ALL
SELECT 'total', (SELECT count(*) FROM code_vocabulary) + (SELECT count(*) FROM unseen)"""

REPLAY_VOCABULARY_GROWTH_SQL = TOKENS_CTE + """,
days AS (SELECT wonbu_no, max(last_change_ilsi) AS batch_day FROM final_rulings GROUP BY wonbu_no),
dated AS (SELECT t.token, t.rank, t.code_column, d.batch_day FROM col_tokens t JOIN days d ON t.wonbu_no = d.wonbu_no),
first_day AS (SELECT token, min(batch_day) AS batch_day FROM dated GROUP BY token),
firsts AS (
  SELECT d.token, d.batch_day, min(d.rank) AS rank, arg_min(d.code_column, d.rank) AS code_column
  FROM dated d JOIN first_day f ON d.token = f.token AND d.batch_day = f.batch_day GROUP BY d.token, d.batch_day
),
fresh AS (SELECT * FROM firsts WHERE token NOT IN (SELECT token FROM code_vocabulary))
SELECT token, CAST((SELECT coalesce(max(token_id), -1) FROM code_vocabulary)
                   + row_number() OVER (ORDER BY batch_day, rank, token COLLATE "C") AS BIGINT) AS token_id,
       batch_day, code_column
FROM fresh"""
