-- uses: usable_sales, channels
WITH facts AS (
    SELECT city_id, channel_key, sales_amount, 0 AS answer FROM usable_sales JOIN channels ON channel = retail_name
    UNION ALL
    SELECT city_id, channel_key, 0, 1 FROM consumer_behavior JOIN channels ON preferred_channel = consumer_name
    WHERE city_id IS NOT NULL AND customer_id IS NOT NULL
), totals AS (
    SELECT city_id, channel_key, CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28, 2)) AS total_sales,
        coalesce(sum(answer), 0)::BIGINT AS answers
    FROM (SELECT * FROM (SELECT DISTINCT city_id FROM facts), channels) LEFT JOIN facts USING (city_id, channel_key)
    GROUP BY ALL
)
SELECT *, CAST(total_sales AS DOUBLE) / nullif(sum(total_sales) OVER city, 0) AS sales_share,
    answers / nullif(sum(answers) OVER city, 0) AS answer_share,
    sales_share / nullif(answer_share, 0) AS sales_index
FROM totals
WINDOW city AS (PARTITION BY city_id)
