-- Expected result of the rule_table_validation job, as DuckDB SQL over views named after the tables.
WITH rules AS (SELECT DISTINCT priority, intent, system_name FROM routing_rules),
flags AS (
  SELECT r.*,
    [CASE WHEN intent IS NULL THEN 'null_key' END,
     CASE WHEN system_name IS NULL THEN 'null_target' END,
     CASE WHEN intent IS NOT NULL AND EXISTS (SELECT 1 FROM rules o WHERE o.intent = r.intent AND o.priority < r.priority) THEN 'shadowed' END,
     CASE WHEN intent IS NOT NULL AND EXISTS (SELECT 1 FROM rules o WHERE o.intent = r.intent AND o.priority = r.priority
                                             AND o.system_name IS DISTINCT FROM r.system_name) THEN 'tie' END,
     CASE WHEN intent IS NOT NULL AND EXISTS (SELECT 1 FROM rules o WHERE lower(o.intent) = lower(r.intent) AND o.intent <> r.intent) THEN 'case_collision' END,
     CASE WHEN regexp_matches(intent, '^\s|\s$') THEN 'padded' END,
     CASE WHEN regexp_matches(intent, '[^\x00-\x7F]') THEN 'non_ascii' END] AS problems
  FROM rules r
)
SELECT priority, intent, system_name, unnest(list_filter(problems, lambda p: p IS NOT NULL)) AS problem FROM flags
