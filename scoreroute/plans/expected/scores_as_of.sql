-- Expected result of the scores_as_of job, as DuckDB SQL over views named after the tables.
WITH items AS (
  SELECT epk_id, scored_at, unnest(map_entries(calibrated_score_array)) AS e FROM score_maps),
log AS (
  SELECT epk_id, intent, scored_at, score FROM score_entries WHERE epk_id IS NOT NULL AND intent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY epk_id, intent, scored_at ORDER BY ingested_at DESC, entry_id DESC) = 1)
SELECT i.epk_id, i.e.key AS intent, i.scored_at, i.e.value AS score, l.score AS log_score, l.scored_at AS log_scored_at
FROM items i ASOF LEFT JOIN log l ON i.epk_id = l.epk_id AND i.e.key = l.intent AND i.scored_at >= l.scored_at
