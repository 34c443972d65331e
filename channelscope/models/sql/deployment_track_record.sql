WITH periods AS (
    SELECT deployment_id, model_name, version_no, deployed_at,
        lead(deployed_at) OVER (PARTITION BY model_name ORDER BY deployed_at, deployment_id) AS replaced_at
    FROM deployments SEMI JOIN model_versions USING (model_name, version_no)
), answers AS (
    SELECT DISTINCT case_id, version_id, model_name, version_no AS answered_by, scored_at, predicted_label, actual_label
    FROM prediction_log JOIN model_versions USING (version_id)
)
SELECT periods.*,
    count(*) FILTER (answered_by = version_no) AS served,
    count(*) FILTER (answered_by = version_no AND predicted_label IS NULL) AS failed,
    count(*) FILTER (answered_by != version_no) AS shadowed,
    avg((predicted_label = actual_label)::INT) FILTER (answered_by = version_no) AS served_accuracy,
    avg((predicted_label = actual_label)::INT) FILTER (answered_by != version_no) AS shadow_accuracy
FROM periods
LEFT JOIN answers ON answers.model_name = periods.model_name
    AND scored_at >= deployed_at AND scored_at < coalesce(replaced_at, 'infinity')
GROUP BY ALL
