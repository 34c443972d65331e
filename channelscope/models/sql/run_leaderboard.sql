-- uses: run_summaries
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY f1_score DESC, run_id)::INT AS place,
    experiment_name, run_id, f1_score, accuracy, max_depth, learning_rate
FROM run_summaries JOIN experiments USING (experiment_id)
WHERE f1_score IS NOT NULL
QUALIFY place <= 3
