-- Expected result of the intent_messages_from_entries job, as DuckDB SQL over views named after the tables.
WITH unique_entries AS (SELECT DISTINCT entry_id, epk_id, intent, score, scored_at, ingested_at, model_version FROM score_entries),
kept AS (
  SELECT * FROM (
    SELECT epk_id, intent, score, scored_at,
           row_number() OVER (PARTITION BY epk_id, intent ORDER BY scored_at DESC, ingested_at DESC, entry_id DESC) AS rn
    FROM unique_entries WHERE intent IS NOT NULL)
  WHERE rn = 1
),
effective AS (
  SELECT intent, priority, system_name FROM (
    SELECT intent, priority, system_name,
           row_number() OVER (PARTITION BY intent ORDER BY priority, system_name NULLS LAST) AS rn
    FROM routing_rules WHERE intent IS NOT NULL)
  WHERE rn = 1
)
SELECT CAST(12000 AS INT) AS message_id, k.epk_id AS key,
       {'product_intents': list({'intent': k.intent, 'score': k.score,
                                 'system_name': CASE WHEN r.intent IS NOT NULL THEN r.system_name ELSE '' END} ORDER BY k.intent),
        'epk_id': k.epk_id} AS data
FROM kept k LEFT JOIN effective r ON k.intent = r.intent GROUP BY k.epk_id
