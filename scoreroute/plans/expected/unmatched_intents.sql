-- Expected result of the unmatched_intents job, as DuckDB SQL over views named after the tables.
WITH entries AS (
  SELECT epk_id,
         CAST(unnest(generate_series(0, CAST(cardinality(calibrated_score_array) AS BIGINT) - 1)) AS INT) AS pos,
         unnest(map_keys(calibrated_score_array)) AS intent,
         unnest(map_values(calibrated_score_array)) AS score
  FROM score_maps
  WHERE cardinality(calibrated_score_array) > 0
)
SELECT intent, count(*) AS n_items, count(DISTINCT epk_id) AS n_entities FROM entries
WHERE intent NOT IN (SELECT intent FROM routing_rules WHERE intent IS NOT NULL)
GROUP BY intent
