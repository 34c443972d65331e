-- uses: class_measures
SELECT version_id, actual_label, predicted_label, count(case_id) AS cases,
    count(case_id) / nullif(support, 0) AS actual_share
FROM (SELECT version_id, class_label AS actual_label, support FROM class_measures)
JOIN (SELECT version_id, class_label AS predicted_label FROM class_measures) USING (version_id)
LEFT JOIN judged_cases USING (version_id, actual_label, predicted_label)
GROUP BY version_id, actual_label, predicted_label, support
