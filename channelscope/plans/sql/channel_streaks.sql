-- uses: weekly_labels
WITH islands AS (
    SELECT *, week_start - 7 * row_number() OVER (PARTITION BY city_id,
        optimal_channel ORDER BY week_start)::INT AS island
    FROM weekly_labels
), streaks AS (
    SELECT city_id, min(week_start) AS first_week, max(week_start) AS last_week, optimal_channel, count(*) AS weeks
    FROM islands
    GROUP BY city_id, optimal_channel, island
)
SELECT streaks.*, later.optimal_channel AS next_channel
FROM streaks LEFT JOIN weekly_labels AS later ON later.city_id = streaks.city_id AND later.week_start = last_week + 7
