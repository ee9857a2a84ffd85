-- Expected result of the rule_change_handover job, as DuckDB SQL over views named after the tables.
WITH effective AS (
  SELECT intent, priority, system_name FROM (
    SELECT intent, priority, system_name,
           row_number() OVER (PARTITION BY intent ORDER BY priority, system_name NULLS LAST) AS rn
    FROM routing_rules WHERE intent IS NOT NULL)
  WHERE rn = 1
),
previous AS (
  SELECT intent, priority, system_name FROM (
    SELECT intent, priority, system_name,
           row_number() OVER (PARTITION BY intent ORDER BY priority, system_name NULLS LAST) AS rn
    FROM routing_rules_previous WHERE intent IS NOT NULL)
  WHERE rn = 1
),
entries AS (
  SELECT epk_id, scored_at, ingested_at,
         CAST(unnest(generate_series(0, CAST(cardinality(calibrated_score_array) AS BIGINT) - 1)) AS INT) AS pos,
         unnest(map_keys(calibrated_score_array)) AS intent,
         unnest(map_values(calibrated_score_array)) AS score
  FROM score_maps
  WHERE cardinality(calibrated_score_array) > 0
),
pairs AS (
  SELECT DISTINCT e.epk_id, e.intent, nullif(o.system_name, '') AS old_system, nullif(n.system_name, '') AS new_system
  FROM entries e LEFT JOIN previous o ON e.intent = o.intent LEFT JOIN effective n ON e.intent = n.intent
),
moves AS (
  SELECT new_system AS system_name, epk_id, intent, true AS gains FROM pairs WHERE new_system IS DISTINCT FROM old_system
  UNION ALL
  SELECT old_system, epk_id, intent, false FROM pairs WHERE new_system IS DISTINCT FROM old_system
)
SELECT system_name, epk_id,
       coalesce(list(intent ORDER BY intent) FILTER (gains), []) AS gained,
       coalesce(list(intent ORDER BY intent) FILTER (NOT gains), []) AS lost
FROM moves WHERE system_name IS NOT NULL GROUP BY system_name, epk_id
