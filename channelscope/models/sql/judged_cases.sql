-- The logged cases with both labels, copies counted once.
SELECT DISTINCT *, actual_label = predicted_label AS is_right
FROM prediction_log
WHERE actual_label IS NOT NULL AND predicted_label IS NOT NULL
