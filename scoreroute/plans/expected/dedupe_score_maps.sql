-- Expected result of the dedupe_score_maps job, as DuckDB SQL over views named after the tables.
SELECT DISTINCT epk_id, calibrated_score_array, scored_at, ingested_at FROM score_maps
