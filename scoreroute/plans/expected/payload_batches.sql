-- Expected result of the payload_batches job, as DuckDB SQL over views named after the tables.
WITH messages AS (
WITH effective AS (
    SELECT intent, priority, system_name FROM (
      SELECT intent, priority, system_name,
             row_number() OVER (PARTITION BY intent ORDER BY priority, system_name NULLS LAST) AS rn
      FROM routing_rules WHERE intent IS NOT NULL)
    WHERE rn = 1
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
    FROM entries e LEFT JOIN effective r ON e.intent = r.intent
  )
  SELECT CAST(12000 AS INT) AS message_id, epk_id AS key,
         {'product_intents': list({'intent': intent, 'score': score, 'system_name': system_name} ORDER BY pos, intent NULLS FIRST, score NULLS FIRST, system_name NULLS FIRST), 'epk_id': epk_id} AS data
  FROM routed GROUP BY epk_id
),
numbered AS (
  SELECT *, CASE WHEN key IS NULL THEN 0 ELSE CAST(((key % 16) + 16) % 16 AS INT) END AS bucket FROM messages
),
chunked AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY bucket ORDER BY key NULLS FIRST) - 1) // 100 AS INT) AS chunk FROM numbered
)
SELECT bucket, chunk, list({'message_id': message_id, 'key': key, 'data': data} ORDER BY key NULLS FIRST) AS payload
FROM chunked GROUP BY bucket, chunk
