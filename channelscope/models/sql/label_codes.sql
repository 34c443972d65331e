SELECT optimal_channel AS class_label, (row_number() OVER (ORDER BY optimal_channel) - 1)::INT AS label_code,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS class_share, count(*) OVER () AS class_count
FROM feature_rows
WHERE optimal_channel IS NOT NULL
GROUP BY optimal_channel
