-- Expected result of the first_score job, as DuckDB SQL over views named after the tables.
WITH unique_entries AS (SELECT DISTINCT entry_id, epk_id, intent, score, scored_at, ingested_at, model_version FROM score_entries),
firsts AS (
  SELECT epk_id, intent, score FROM (
    SELECT epk_id, intent, score,
           row_number() OVER (PARTITION BY epk_id, intent ORDER BY scored_at, entry_id) AS rn
    FROM unique_entries)
  WHERE rn = 1
)
SELECT epk_id, intent, score FROM firsts
