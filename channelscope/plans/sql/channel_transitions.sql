-- uses: weekly_labels
WITH moves AS (
    SELECT earlier.city_id, earlier.optimal_channel AS from_channel, later.optimal_channel AS to_channel
    FROM weekly_labels AS earlier
    JOIN weekly_labels AS later ON later.city_id = earlier.city_id AND later.week_start = earlier.week_start + 7
)
SELECT from_channel, to_channel, count(city_id) AS transitions, count(DISTINCT city_id) AS city_count,
    count(city_id) / nullif(sum(count(city_id)) OVER (PARTITION BY from_channel), 0) AS probability
FROM (SELECT a.channel_label AS from_channel, b.channel_label AS to_channel FROM channels AS a, channels AS b)
LEFT JOIN moves USING (from_channel, to_channel)
GROUP BY from_channel, to_channel
