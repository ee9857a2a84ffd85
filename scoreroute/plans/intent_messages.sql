-- Flagship routing as SQL text over two registered views, the score maps and the routing rules.
-- A named subquery reduces the rules to one winner per key; a derived table explodes the maps
-- with each entry's position; a second named subquery regroups the routed items per entity.
WITH effective_rules AS (
  SELECT intent,
         min(named_struct('priority', priority,
                          'null_target', system_name IS NULL,
                          'system_name', system_name)) AS winner
  FROM scoreroute_routing_rules
  WHERE intent IS NOT NULL
  GROUP BY intent
),
product_intents AS (
  SELECT a.epk_id,
         sort_array(collect_list(named_struct(
           'pos', a.pos,
           'intent', a.intent,
           'score', a.score,
           'system_name', CASE WHEN r.intent IS NOT NULL THEN r.winner.system_name ELSE '' END))) AS items
  FROM (SELECT epk_id, posexplode(calibrated_score_array) AS (pos, intent, score) FROM scoreroute_score_maps) AS a
  LEFT JOIN effective_rules AS r ON a.intent = r.intent
  GROUP BY a.epk_id
)
SELECT CAST(12000 AS INT) AS message_id,
       pi.epk_id AS key,
       named_struct(
         'product_intents',
         transform(pi.items, x -> named_struct('intent', x.intent, 'score', x.score, 'system_name', x.system_name)),
         'epk_id', pi.epk_id) AS data
FROM product_intents AS pi
