-- Expected result of the changed_entity_messages job, as DuckDB SQL over views named after the tables.
WITH newest AS (
  SELECT epk_id, calibrated_score_array AS new_map, scored_at AS new_at FROM (
    SELECT *, row_number() OVER (PARTITION BY epk_id ORDER BY scored_at DESC, ingested_at DESC) AS rn
    FROM score_maps WHERE epk_id IS NOT NULL)
  WHERE rn = 1
),
merged AS (
  SELECT coalesce(s.epk_id, n.epk_id) AS epk_id,
         s.epk_id IS NOT NULL AS known,
         s.calibrated_score_array AS old_map,
         n.new_at IS NOT NULL AND (s.updated_at IS NULL OR n.new_at > s.updated_at) AS applies,
         n.new_map, n.new_at, s.updated_at
  FROM score_snapshot s FULL OUTER JOIN newest n ON s.epk_id = n.epk_id
),
effective AS (
  SELECT intent, priority, system_name FROM (
    SELECT intent, priority, system_name,
           row_number() OVER (PARTITION BY intent ORDER BY priority, system_name NULLS LAST) AS rn
    FROM routing_rules WHERE intent IS NOT NULL)
  WHERE rn = 1
),
changed AS (
  SELECT epk_id, new_map FROM merged
  WHERE applies AND cardinality(new_map) > 0
    AND (NOT known OR list_sort(map_entries(old_map)) IS DISTINCT FROM list_sort(map_entries(new_map)))
),
entries AS (
  SELECT epk_id,
         unnest(generate_series(0, CAST(cardinality(new_map) AS BIGINT) - 1)) AS pos,
         unnest(map_keys(new_map)) AS intent,
         unnest(map_values(new_map)) AS score
  FROM changed
)
SELECT CAST(12000 AS INT) AS message_id, e.epk_id AS key,
       {'product_intents': list({'intent': e.intent, 'score': e.score,
                                 'system_name': CASE WHEN r.intent IS NOT NULL THEN r.system_name ELSE '' END} ORDER BY e.pos),
        'epk_id': e.epk_id} AS data
FROM entries e LEFT JOIN effective r ON e.intent = r.intent GROUP BY e.epk_id
