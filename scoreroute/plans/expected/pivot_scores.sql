-- Expected result of the pivot_scores job, as DuckDB SQL over views named after the tables.
WITH unique_entries AS (SELECT DISTINCT entry_id, epk_id, intent, score, scored_at, ingested_at, model_version FROM score_entries),
firsts AS (
  SELECT epk_id, intent, score FROM (
    SELECT epk_id, intent, score,
           row_number() OVER (PARTITION BY epk_id, intent ORDER BY scored_at, entry_id) AS rn
    FROM unique_entries)
  WHERE rn = 1
),
top5 AS (
  SELECT intent, row_number() OVER (ORDER BY n DESC, intent) AS k FROM (
    SELECT intent, count(DISTINCT entry_id) AS n FROM unique_entries WHERE intent IS NOT NULL GROUP BY intent)
  ORDER BY n DESC, intent LIMIT 5
),
entities AS (SELECT DISTINCT epk_id FROM unique_entries)
SELECT e.epk_id,
       max(f.score) FILTER (WHERE t.k = 1) AS s1, max(f.score) FILTER (WHERE t.k = 2) AS s2,
       max(f.score) FILTER (WHERE t.k = 3) AS s3, max(f.score) FILTER (WHERE t.k = 4) AS s4,
       max(f.score) FILTER (WHERE t.k = 5) AS s5
FROM entities e
LEFT JOIN (firsts f JOIN top5 t ON f.intent = t.intent) ON f.epk_id IS NOT DISTINCT FROM e.epk_id
GROUP BY e.epk_id
