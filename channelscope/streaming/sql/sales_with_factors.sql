-- uses: usable_sales
SELECT sold.*, if(isnan(avg_temp_c), NULL, avg_temp_c) AS avg_temp_c,
    if(isnan(rainfall_mm), NULL, rainfall_mm) AS rainfall_mm, festival,
    market_factors.city_id IS NOT NULL AS has_factors
FROM (
    SELECT week_start, city_id, CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28, 2)) AS total_sales,
        coalesce(sum(units_sold), 0)::BIGINT AS total_units
    FROM usable_sales
    GROUP BY ALL
) AS sold
LEFT JOIN market_factors USING (week_start, city_id)
