-- Expected result of the score_map_quarantine job, as DuckDB SQL over views named after the tables.
WITH flagged AS (
  SELECT epk_id, scored_at, ingested_at,
    [CASE WHEN cardinality(calibrated_score_array) = 0 THEN 'empty_map' END,
     CASE WHEN list_bool_or(list_transform(map_values(calibrated_score_array), lambda v: coalesce(isinf(v), false))) THEN 'infinite_score' END,
     CASE WHEN list_bool_or(list_transform(map_values(calibrated_score_array), lambda v: coalesce(isnan(v), false))) THEN 'nan_score' END,
     CASE WHEN epk_id IS NULL THEN 'null_id' END,
     CASE WHEN calibrated_score_array IS NULL THEN 'null_map' END,
     CASE WHEN list_bool_or(list_transform(map_values(calibrated_score_array), lambda v: v IS NULL)) THEN 'null_score' END] AS r
  FROM score_maps
)
SELECT epk_id, scored_at, ingested_at, list_filter(r, lambda x: x IS NOT NULL) AS reasons FROM flagged
WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0
