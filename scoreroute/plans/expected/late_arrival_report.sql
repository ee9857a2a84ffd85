-- Expected result of the late_arrival_report job, as DuckDB SQL over views named after the tables.
SELECT CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scored_at) > 86400000000) AS n_late,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(scored_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM score_maps GROUP BY 1
