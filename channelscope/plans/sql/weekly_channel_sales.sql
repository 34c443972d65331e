-- uses: usable_sales
SELECT *,
    CAST(total_sales AS DOUBLE) / nullif(sum(total_sales) OVER (PARTITION BY week_start, city_id), 0) AS sales_share
FROM (
    SELECT week_start, city_id, channel, count(*) AS row_count,
        CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28, 2)) AS total_sales,
        CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units
    FROM usable_sales
    GROUP BY ALL
)
