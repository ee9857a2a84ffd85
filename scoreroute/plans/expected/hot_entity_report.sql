-- Expected result of the hot_entity_report job, as DuckDB SQL over views named after the tables.
WITH per_entity AS (
  SELECT epk_id, sum(cardinality(calibrated_score_array)) AS n_items
  FROM score_maps WHERE cardinality(calibrated_score_array) > 0 GROUP BY epk_id
),
total AS (SELECT sum(n_items) AS t FROM per_entity)
SELECT epk_id, n_items, n_items / t AS share FROM per_entity, total WHERE n_items >= 0.001 * t
