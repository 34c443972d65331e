-- The label of each week and city, from the rows received before April 2024 alone.
WITH early_sales AS (SELECT * FROM retail_sales WHERE received_at < TIMESTAMP '2024-04-01'),
    early_answers AS (SELECT * FROM consumer_behavior WHERE received_at < TIMESTAMP '2024-04-01'),
    early_reports AS (SELECT * FROM competitor_signals WHERE received_at < TIMESTAMP '2024-04-01')
SELECT DISTINCT week_start, city_id, optimal_channel AS old_channel
FROM (
    WITH retail_sales AS (FROM early_sales), consumer_behavior AS (FROM early_answers),
        competitor_signals AS (FROM early_reports)
    SELECT * FROM ({{channel_scores}})
)
