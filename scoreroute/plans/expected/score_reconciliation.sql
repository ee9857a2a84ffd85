-- Expected result of the score_reconciliation job, as DuckDB SQL over views named after the tables.
WITH entries AS (
  SELECT epk_id, scored_at, ingested_at,
         CAST(unnest(generate_series(0, CAST(cardinality(calibrated_score_array) AS BIGINT) - 1)) AS INT) AS pos,
         unnest(map_keys(calibrated_score_array)) AS intent,
         unnest(map_values(calibrated_score_array)) AS score
  FROM score_maps
  WHERE cardinality(calibrated_score_array) > 0
),
log AS (
  SELECT epk_id, intent, score FROM (
    SELECT *, row_number() OVER (PARTITION BY epk_id, intent ORDER BY scored_at DESC, ingested_at DESC, entry_id DESC) AS rn
    FROM score_entries WHERE epk_id IS NOT NULL AND intent IS NOT NULL)
  WHERE rn = 1
),
maps AS (
  SELECT epk_id, intent, score FROM (
    SELECT *, row_number() OVER (PARTITION BY epk_id, intent ORDER BY scored_at DESC, ingested_at DESC, score DESC NULLS LAST) AS rn
    FROM entries WHERE epk_id IS NOT NULL)
  WHERE rn = 1
)
SELECT coalesce(l.intent, m.intent) AS intent,
       count(*) FILTER (l.epk_id IS NOT NULL AND m.epk_id IS NOT NULL AND l.score IS NOT DISTINCT FROM m.score) AS n_equal,
       count(*) FILTER (l.epk_id IS NOT NULL AND m.epk_id IS NOT NULL AND l.score IS DISTINCT FROM m.score) AS n_different,
       count(*) FILTER (m.epk_id IS NULL) AS n_log_only,
       count(*) FILTER (l.epk_id IS NULL) AS n_maps_only
FROM log l FULL JOIN maps m ON l.epk_id = m.epk_id AND l.intent = m.intent
GROUP BY 1
