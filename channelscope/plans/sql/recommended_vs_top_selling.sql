-- uses: weekly_labels, weekly_sales_by_key
WITH standings AS (
    SELECT *, row_number() OVER (rivals ORDER BY sales DESC, channel_no) = 1 AS is_top,
        sum(sales) OVER rivals AS all_sales
    FROM weekly_sales_by_key
    WINDOW rivals AS (PARTITION BY week_start, city_id)
)
SELECT optimal_channel, count(*) AS recommendations, count(*) FILTER (same.is_top) AS same_week_hits,
    count(later.city_id) AS followed, count(*) FILTER (later.is_top) AS next_week_hits,
    CAST(sum(later.sales) AS DOUBLE) / nullif(sum(later.all_sales), 0) AS next_week_sales_share
FROM weekly_labels AS advice
JOIN standings AS same
    ON same.city_id = advice.city_id AND same.week_start = advice.week_start AND same.channel_label = optimal_channel
LEFT JOIN standings AS later
    ON later.city_id = advice.city_id AND later.week_start = advice.week_start + 7
        AND later.channel_label = optimal_channel
GROUP BY optimal_channel
