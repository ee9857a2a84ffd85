-- Expected result of the score_history job, as DuckDB SQL over views named after the tables.
WITH moments AS (
  SELECT epk_id, intent, scored_at, score FROM (
    SELECT *, row_number() OVER (PARTITION BY epk_id, intent, scored_at ORDER BY ingested_at DESC, entry_id DESC) AS rn
    FROM score_entries WHERE epk_id IS NOT NULL AND intent IS NOT NULL)
  WHERE rn = 1
),
neighbours AS (
  SELECT *, row_number() OVER w AS n, lag(score) OVER w AS before
  FROM moments WINDOW w AS (PARTITION BY epk_id, intent ORDER BY scored_at)
)
SELECT epk_id, intent, scored_at AS valid_from,
       lead(scored_at) OVER (PARTITION BY epk_id, intent ORDER BY scored_at) AS valid_to, score
FROM neighbours WHERE n = 1 OR score IS DISTINCT FROM before
