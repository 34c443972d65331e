-- uses: scored_city_weeks
SELECT week_start, city_id, channel_label,
    0.24 * affinity[channel_no] AS affinity_part,
    0.16 * sentiment[channel_no] AS sentiment_part,
    0.3 * scaled_sales[channel_no] AS sales_part,
    affinity_part + sentiment_part + sales_part AS channel_score,
    row_number() OVER (PARTITION BY week_start, city_id ORDER BY combined[channel_no] DESC, channel_no)::INT AS place
FROM scored_city_weeks, channels
WHERE optimal_channel IS NOT NULL
