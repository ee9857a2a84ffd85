-- Expected result of the scan_scores job, as DuckDB SQL over views named after the tables.
SELECT epk_id, calibrated_score_array FROM score_maps
