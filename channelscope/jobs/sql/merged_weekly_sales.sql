-- uses: usable_sales
SELECT week_start, city_id, channel, CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28, 2)) AS total_sales,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units,
    count(DISTINCT date_trunc('quarter', received_at)) AS deliveries, max(received_at) AS last_received_at
FROM usable_sales
GROUP BY ALL
