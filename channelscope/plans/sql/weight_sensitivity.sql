-- uses: scored_city_weeks
WITH settings AS (
    SELECT * FROM (VALUES (10), (30), (50)) AS s(sales_weight_pct), (VALUES (40), (60), (80)) AS a(affinity_weight_pct)
), trials AS (
    SELECT sales_weight_pct, affinity_weight_pct, week_start, city_id, optimal_channel, channel_no,
        channel_label AS winner,
        sales_weight_pct * 0.01 AS s, affinity_weight_pct * 0.01 AS a,
        (0.7 - s) * (a * affinity[channel_no] + (1 - a) * sentiment[channel_no])
            + 0.3 * demographic_score + s * scaled_sales[channel_no] AS score
    FROM scored_city_weeks, settings, channels
    WHERE optimal_channel IS NOT NULL
), winners AS (
    SELECT DISTINCT ON (sales_weight_pct, affinity_weight_pct, week_start, city_id) * FROM trials ORDER BY score DESC,
        channel_no
)
SELECT sales_weight_pct, affinity_weight_pct, channel_label,
    count(*) FILTER (winner = channel_label) AS wins,
    count(*) FILTER (winner = channel_label AND optimal_channel <> channel_label) AS gained,
    count(*) FILTER (winner <> channel_label AND optimal_channel = channel_label) AS lost
FROM (SELECT * FROM settings, channels) LEFT JOIN winners USING (sales_weight_pct, affinity_weight_pct)
GROUP BY ALL
