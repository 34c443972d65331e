SELECT version_id, CAST(date_trunc('week', scored_at) AS DATE) AS week_start, model_name, version_no,
    count(*) AS cases, count(*) FILTER (predicted_label IS NULL) AS failed,
    count(actual_label = predicted_label) AS judged, count(*) FILTER (actual_label = predicted_label) AS correct,
    avg((actual_label = predicted_label)::INT) AS accuracy
FROM (SELECT DISTINCT * FROM prediction_log) LEFT JOIN model_versions USING (version_id)
GROUP BY ALL
