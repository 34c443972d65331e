-- uses: weekly_sales_by_key
WITH calendar AS (
    SELECT city_id, CAST(unnest(generate_series(min(week_start), max(week_start),
        INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM usable_sales
    GROUP BY city_id
), series AS (
    SELECT city_id, channel_key, week_start, CAST(coalesce(sales, 0) AS DECIMAL(28, 2)) AS total_sales
    FROM (SELECT * FROM calendar, channels) LEFT JOIN weekly_sales_by_key USING (city_id, week_start, channel_key)
)
SELECT *,
    lag(total_sales) OVER weeks AS previous_sales,
    CASE WHEN previous_sales > 0 THEN CAST(total_sales - previous_sales AS DOUBLE) / previous_sales END AS growth,
    avg(total_sales) OVER (weeks ROWS 3 PRECEDING) AS mean_4_weeks
FROM series
WINDOW weeks AS (PARTITION BY city_id, channel_key ORDER BY week_start)
