-- Expected result of the rule_branches job, as DuckDB SQL over views named after the tables.
WITH effective AS (
  SELECT intent, priority, system_name FROM (
    SELECT intent, priority, system_name,
           row_number() OVER (PARTITION BY intent ORDER BY priority, system_name NULLS LAST) AS rn
    FROM routing_rules WHERE intent IS NOT NULL)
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
branches AS (
  SELECT priority, system_name, list(DISTINCT intent ORDER BY intent) AS intents
  FROM routing_rules WHERE intent IS NOT NULL GROUP BY priority, system_name
),
caught AS (
  SELECT r.priority, r.system_name, count(*) AS n_items, count(DISTINCT e.epk_id) AS n_entities
  FROM entries e JOIN effective r ON e.intent = r.intent GROUP BY r.priority, r.system_name
)
SELECT b.priority, b.system_name, b.intents, coalesce(c.n_items, 0) AS n_items, coalesce(c.n_entities, 0) AS n_entities
FROM branches b LEFT JOIN caught c ON b.priority = c.priority AND b.system_name IS NOT DISTINCT FROM c.system_name
