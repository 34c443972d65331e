-- Precision, recall and F1 of each label that occurs in a version's judged cases.
-- uses: judged_cases
SELECT version_id, class_label,
    count(*) FILTER (actual_label = class_label) AS support,
    coalesce(avg(is_right::INT) FILTER (predicted_label = class_label), 0) AS precision,
    coalesce(avg(is_right::INT) FILTER (actual_label = class_label), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score
FROM (SELECT DISTINCT version_id, unnest([actual_label, predicted_label]) AS class_label FROM judged_cases)
JOIN judged_cases USING (version_id)
GROUP BY version_id, class_label
