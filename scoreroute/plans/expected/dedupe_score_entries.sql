-- Expected result of the dedupe_score_entries job, as DuckDB SQL over views named after the tables.
SELECT DISTINCT entry_id, epk_id, intent, score, scored_at, ingested_at, model_version FROM score_entries
