-- Expected result of the map_to_entries job, as DuckDB SQL over views named after the tables.
SELECT epk_id, map_entries(calibrated_score_array) AS entries FROM score_maps
