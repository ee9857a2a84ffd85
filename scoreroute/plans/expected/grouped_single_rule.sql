-- Expected result of the grouped_single_rule job, as DuckDB SQL over views named after the tables.
WITH rule AS (
  SELECT intent, system_name FROM routing_rules WHERE intent IS NOT NULL
  ORDER BY priority, intent, system_name NULLS LAST LIMIT 1
),
entries AS (
  SELECT epk_id,
         CAST(unnest(generate_series(0, CAST(cardinality(calibrated_score_array) AS BIGINT) - 1)) AS INT) AS pos,
         unnest(map_keys(calibrated_score_array)) AS intent,
         unnest(map_values(calibrated_score_array)) AS score
  FROM score_maps
  WHERE cardinality(calibrated_score_array) > 0
),
routed AS (
  SELECT e.*, CASE WHEN r.intent IS NOT NULL THEN r.system_name ELSE '' END AS system_name
  FROM entries e LEFT JOIN rule r ON e.intent = r.intent
)
SELECT epk_id, list({'intent': intent, 'score': score, 'system_name': system_name} ORDER BY pos, intent NULLS FIRST, score NULLS FIRST, system_name NULLS FIRST) AS product_intents FROM routed GROUP BY epk_id
