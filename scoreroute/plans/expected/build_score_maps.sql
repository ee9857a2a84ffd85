-- Expected result of the build_score_maps job, as DuckDB SQL over views named after the tables.
WITH unique_entries AS (SELECT DISTINCT entry_id, epk_id, intent, score, scored_at, ingested_at, model_version FROM score_entries),
kept AS (
  SELECT * FROM (
    SELECT epk_id, intent, score, scored_at,
           row_number() OVER (PARTITION BY epk_id, intent ORDER BY scored_at DESC, ingested_at DESC, entry_id DESC) AS rn
    FROM unique_entries WHERE intent IS NOT NULL)
  WHERE rn = 1
)
SELECT epk_id, map_from_entries(list({'k': intent, 'v': score} ORDER BY intent)) AS calibrated_score_array,
       max(scored_at) AS last_scored_at
FROM kept GROUP BY epk_id
