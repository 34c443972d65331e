-- uses: weekly_labels
SELECT city_id, sum(weeks)::BIGINT AS labelled_weeks, count(*) AS distinct_winners,
    first(optimal_channel ORDER BY weeks DESC, channel_no) AS best_channel,
    max(weeks) AS weeks_won, max(weeks) / sum(weeks) AS win_share,
    max(last_win) AS latest_week, arg_max(optimal_channel, last_win) AS latest_channel
FROM (SELECT city_id, optimal_channel, count(*) AS weeks, max(week_start) AS last_win FROM weekly_labels GROUP BY ALL)
JOIN channels ON channel_label = optimal_channel
GROUP BY city_id
