-- uses: weekly_labels
SELECT latest.city_id, latest.week_start, latest.optimal_channel, earlier.optimal_channel AS previous_channel,
    list_reverse_sort(combined)[1] - list_reverse_sort(combined)[2] AS score_lead
FROM (SELECT DISTINCT ON (city_id) * FROM scored_city_weeks WHERE optimal_channel IS NOT NULL
    ORDER BY week_start DESC) AS latest
LEFT JOIN weekly_labels AS earlier ON earlier.city_id = latest.city_id AND earlier.week_start = latest.week_start - 7
