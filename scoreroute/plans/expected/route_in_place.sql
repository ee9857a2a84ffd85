-- Expected result of the route_in_place job, as DuckDB SQL over views named after the tables.
WITH effective AS (
  SELECT intent, priority, system_name FROM (
    SELECT intent, priority, system_name,
           row_number() OVER (PARTITION BY intent ORDER BY priority, system_name NULLS LAST) AS rn
    FROM routing_rules WHERE intent IS NOT NULL)
  WHERE rn = 1
),
rows_ AS (SELECT row_number() OVER () AS row_id, epk_id, calibrated_score_array FROM score_maps),
entries AS (
  SELECT row_id,
         unnest(generate_series(0, CAST(cardinality(calibrated_score_array) AS BIGINT) - 1)) AS pos,
         unnest(map_keys(calibrated_score_array)) AS intent,
         unnest(map_values(calibrated_score_array)) AS score
  FROM rows_ WHERE cardinality(calibrated_score_array) > 0
),
items AS (
  SELECT row_id,
         list({'intent': e.intent, 'score': e.score,
               'system_name': CASE WHEN r.intent IS NOT NULL THEN r.system_name ELSE '' END} ORDER BY pos) AS product_intents
  FROM entries e LEFT JOIN effective r ON e.intent = r.intent GROUP BY row_id
)
SELECT r.epk_id,
       CASE WHEN r.calibrated_score_array IS NULL THEN NULL
            WHEN cardinality(r.calibrated_score_array) = 0
              THEN CAST([] AS STRUCT(intent VARCHAR, score DOUBLE, system_name VARCHAR)[])
            ELSE i.product_intents END AS product_intents
FROM rows_ r LEFT JOIN items i USING (row_id)
