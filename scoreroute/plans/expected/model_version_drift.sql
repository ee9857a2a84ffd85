-- Expected result of the model_version_drift job, as DuckDB SQL over views named after the tables.
WITH unique_entries AS (
  SELECT DISTINCT entry_id, epk_id, intent, score, scored_at, ingested_at, model_version FROM score_entries
)
SELECT model_version, intent, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS n_finite,
       avg(score) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS mean_score,
       min(score) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS min_score,
       max(score) FILTER (WHERE NOT isnan(score) AND NOT isinf(score)) AS max_score,
       (count(*) - count(*) FILTER (WHERE NOT isnan(score) AND NOT isinf(score))) / count(*) AS non_finite_share
FROM unique_entries GROUP BY model_version, intent
