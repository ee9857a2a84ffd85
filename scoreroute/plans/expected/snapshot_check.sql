-- Expected result of the snapshot_check job, as DuckDB SQL over views named after the tables.
WITH arrived AS (
  SELECT *, ingested_at < TIMESTAMPTZ '2026-03-29 00:00:00+00' AS early FROM score_maps WHERE epk_id IS NOT NULL),
newest AS (
  SELECT epk_id, calibrated_score_array AS scores, scored_at FROM arrived
  QUALIFY row_number() OVER (PARTITION BY epk_id ORDER BY scored_at DESC, ingested_at DESC, calibrated_score_array::VARCHAR) = 1),
newest_early AS (
  SELECT epk_id, calibrated_score_array AS scores, scored_at FROM arrived WHERE early
  QUALIFY row_number() OVER (PARTITION BY epk_id ORDER BY scored_at DESC, ingested_at DESC, calibrated_score_array::VARCHAR) = 1),
ids AS (SELECT epk_id FROM score_snapshot UNION SELECT epk_id FROM newest),
states AS (
  SELECT epk_id,
         coalesce(n.scored_at > s.updated_at, n.scored_at IS NOT NULL) AS new_row,
         coalesce(e.scored_at > s.updated_at, e.scored_at IS NOT NULL) AS early_row,
         CASE WHEN new_row THEN n.scored_at ELSE s.updated_at END AS updated_at,
         CASE WHEN early_row THEN e.scored_at ELSE s.updated_at END AS copy_updated_at,
         list_sort(map_entries(CASE WHEN new_row THEN n.scores ELSE s.calibrated_score_array END)) AS scores,
         list_sort(map_entries(CASE WHEN early_row THEN e.scores ELSE s.calibrated_score_array END)) AS copy_scores
  FROM ids LEFT JOIN score_snapshot s USING (epk_id) LEFT JOIN newest n USING (epk_id) LEFT JOIN newest_early e USING (epk_id))
SELECT epk_id, updated_at, copy_updated_at FROM states
WHERE updated_at IS DISTINCT FROM copy_updated_at OR scores IS DISTINCT FROM copy_scores
