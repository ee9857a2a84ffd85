-- Expected result of the snapshot_upsert job, as DuckDB SQL over views named after the tables.
WITH newest AS (
  SELECT epk_id, calibrated_score_array AS new_map, scored_at AS new_at FROM (
    SELECT *, row_number() OVER (PARTITION BY epk_id ORDER BY scored_at DESC, ingested_at DESC) AS rn
    FROM score_maps WHERE epk_id IS NOT NULL)
  WHERE rn = 1
),
merged AS (
  SELECT coalesce(s.epk_id, n.epk_id) AS epk_id,
         s.epk_id IS NOT NULL AS known,
         s.calibrated_score_array AS old_map,
         n.new_at IS NOT NULL AND (s.updated_at IS NULL OR n.new_at > s.updated_at) AS applies,
         n.new_map, n.new_at, s.updated_at
  FROM score_snapshot s FULL OUTER JOIN newest n ON s.epk_id = n.epk_id
)
SELECT epk_id, CASE WHEN applies THEN new_map ELSE old_map END AS calibrated_score_array,
       CASE WHEN applies THEN new_at ELSE updated_at END AS updated_at
FROM merged
