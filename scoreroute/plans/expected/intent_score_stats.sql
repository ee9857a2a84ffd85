-- Expected result of the intent_score_stats job, as DuckDB SQL over views named after the tables.
WITH unique_entries AS (SELECT DISTINCT entry_id, epk_id, intent, score, scored_at, ingested_at, model_version FROM score_entries)
SELECT intent, count(*) AS n_rows,
       count(*) FILTER (WHERE score IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(score)) AS n_nan,
       count(*) FILTER (WHERE isinf(score)) AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS n_finite,
       min(score) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS min_score,
       max(score) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS max_score,
       avg(score) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS mean_score,
       count(DISTINCT epk_id) AS n_entities
FROM unique_entries GROUP BY intent
