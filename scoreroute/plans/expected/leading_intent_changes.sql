-- Expected result of the leading_intent_changes job, as DuckDB SQL over views named after the tables.
WITH moments AS (
  SELECT epk_id, intent, scored_at, score FROM (
    SELECT *, row_number() OVER (PARTITION BY epk_id, intent, scored_at ORDER BY ingested_at DESC, entry_id DESC) AS rn
    FROM score_entries WHERE epk_id IS NOT NULL AND intent IS NOT NULL)
  WHERE rn = 1
),
periods AS (
  SELECT *, lead(scored_at) OVER (PARTITION BY epk_id, intent ORDER BY scored_at) AS until FROM moments
),
leaders AS (
  SELECT t.epk_id, t.scored_at, p.intent, p.score,
         row_number() OVER (PARTITION BY t.epk_id, t.scored_at ORDER BY p.score DESC NULLS LAST, p.intent) AS place
  FROM (SELECT DISTINCT epk_id, scored_at FROM moments) t
  LEFT JOIN periods p ON p.epk_id = t.epk_id AND p.scored_at <= t.scored_at
    AND t.scored_at < coalesce(p.until, TIMESTAMPTZ '9999-01-01') AND isfinite(p.score)
),
steps AS (
  SELECT *, lag(intent) OVER (PARTITION BY epk_id ORDER BY scored_at) AS previous_intent FROM leaders WHERE place = 1
)
SELECT epk_id, scored_at AS changed_at, previous_intent, intent, score
FROM steps WHERE intent IS DISTINCT FROM previous_intent
