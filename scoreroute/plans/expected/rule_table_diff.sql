-- Expected result of the rule_table_diff job, as DuckDB SQL over views named after the tables.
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
usage AS (SELECT intent, count(*) AS n_items, count(DISTINCT epk_id) AS n_entities FROM entries GROUP BY intent),
targets AS (
  SELECT coalesce(o.intent, n.intent) AS intent,
         CASE WHEN o.intent IS NULL THEN '' ELSE o.system_name END AS old_system_name,
         CASE WHEN n.intent IS NULL THEN '' ELSE n.system_name END AS new_system_name
  FROM previous o FULL JOIN effective n ON o.intent = n.intent
)
SELECT t.*, coalesce(u.n_items, 0) AS n_items, coalesce(u.n_entities, 0) AS n_entities
FROM targets t LEFT JOIN usage u ON t.intent = u.intent
WHERE old_system_name IS DISTINCT FROM new_system_name
