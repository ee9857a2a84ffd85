-- Expected result of the near_miss_intents job, as DuckDB SQL over views named after the tables.
WITH entries AS (
  SELECT epk_id,
         CAST(unnest(generate_series(0, CAST(cardinality(calibrated_score_array) AS BIGINT) - 1)) AS INT) AS pos,
         unnest(map_keys(calibrated_score_array)) AS intent,
         unnest(map_values(calibrated_score_array)) AS score
  FROM score_maps
  WHERE cardinality(calibrated_score_array) > 0
),
keys AS (
  SELECT intent, count(*) AS n_items FROM entries
  WHERE intent NOT IN (SELECT intent FROM routing_rules WHERE intent IS NOT NULL) GROUP BY intent
),
rule_keys AS (SELECT DISTINCT intent FROM routing_rules WHERE intent IS NOT NULL)
SELECT k.intent, r.intent AS rule_intent, k.n_items
FROM keys k JOIN rule_keys r
  ON lower(regexp_replace(nfc_normalize(k.intent), '^\s+|\s+$', '', 'g'))
   = lower(regexp_replace(nfc_normalize(r.intent), '^\s+|\s+$', '', 'g'))
