-- Each run with the last value that it logged for its main metrics and parameters.
SELECT * REPLACE (if(isnan(f1_score), NULL, f1_score) AS f1_score, if(isnan(accuracy), NULL, accuracy) AS accuracy)
FROM (
    SELECT run_id, experiment_id, artifact_uri,
        [m.metric_value FOR m IN metrics IF m.metric_name = 'f1_score'][-1] AS f1_score,
        [m.metric_value FOR m IN metrics IF m.metric_name = 'accuracy'][-1] AS accuracy,
        [p.param_value FOR p IN params IF p.param_name = 'max_depth'][-1] AS max_depth,
        [p.param_value FOR p IN params IF p.param_name = 'learning_rate'][-1] AS learning_rate
    FROM training_runs
)
