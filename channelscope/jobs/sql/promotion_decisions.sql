-- uses: ranked_versions
WITH applied_versions AS (
    SELECT * FROM ranked_versions WHERE recency <= 2 QUALIFY count(*) OVER (PARTITION BY model_name) = 2
), accuracies AS (
    SELECT version_id, avg((class_label = optimal_channel)::INT) AS accuracy
    FROM ({{class_margins}}) JOIN feature_rows USING (row_id)
    WHERE place = 1
    GROUP BY version_id
)
SELECT model_name,
    max(version_no) FILTER (recency = 1) AS candidate_version, max(version_no) FILTER (recency = 2) AS champion_version,
    (SELECT count(optimal_channel) FROM feature_rows) AS holdout_rows,
    max(accuracy) FILTER (recency = 1) AS candidate_accuracy, max(accuracy) FILTER (recency = 2) AS champion_accuracy,
    CASE WHEN champion_version IS NULL THEN 'not_enough_versions'
         WHEN candidate_accuracy > champion_accuracy THEN 'promote' ELSE 'retain' END AS decision,
    CASE decision WHEN 'promote' THEN candidate_version WHEN 'retain' THEN champion_version END AS serving_version
FROM ranked_versions LEFT JOIN accuracies USING (version_id)
GROUP BY model_name
