-- Expected result of the system_feeds job, as DuckDB SQL over views named after the tables.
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
numbered AS (
  SELECT r.system_name, e.epk_id, e.intent, e.score,
         row_number() OVER (PARTITION BY r.system_name, e.epk_id ORDER BY e.pos, e.intent, e.score NULLS FIRST) AS n,
         count(*) OVER (PARTITION BY r.system_name, e.epk_id) AS total
  FROM entries e JOIN effective r ON e.intent = r.intent
  WHERE r.system_name <> ''
)
SELECT system_name, epk_id, CAST((n - 1) // 100 + 1 AS INT) AS part, CAST((total - 1) // 100 + 1 AS INT) AS n_parts,
       list({'intent': intent, 'score': score} ORDER BY n) AS items
FROM numbered GROUP BY ALL
