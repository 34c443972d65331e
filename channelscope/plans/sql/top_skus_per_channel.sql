-- uses: usable_sales, channels
SELECT city_id, channel, row_number() OVER (PARTITION BY city_id, channel ORDER BY total_sales DESC,
    sku_id)::INT AS place,
    sku_id, product_name, total_sales, total_units
FROM (
    SELECT city_id, channel, sku_id, CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28, 2)) AS total_sales,
        coalesce(sum(units_sold), 0)::BIGINT AS total_units
    FROM usable_sales JOIN channels ON channel = retail_name
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT sku_id, min(product_name) AS product_name FROM products GROUP BY sku_id) USING (sku_id)
QUALIFY place <= 3
