-- uses: weekly_sales_panel
SELECT *
FROM weekly_sales_panel
JOIN (
    SELECT week_start, city_id, count(*) AS row_count,
        count(*) FILTER (received_at >= week_start + INTERVAL 8 DAY) AS late_rows
    FROM usable_sales
    GROUP BY ALL
) USING (week_start, city_id)
