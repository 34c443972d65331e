-- uses: first_published_labels, scored_city_weeks
SELECT week_start, city_id, old_channel, optimal_channel AS new_channel, had_late_sales
FROM first_published_labels
JOIN scored_city_weeks USING (week_start, city_id)
JOIN (
    SELECT week_start, city_id, max(received_at) >= TIMESTAMP '2024-04-01' AS had_late_sales
        FROM usable_sales GROUP BY ALL
) USING (week_start, city_id)
WHERE old_channel IS DISTINCT FROM optimal_channel
