-- The weekly sales panel in long form: five rows per week and city.
-- uses: usable_sales, channels
SELECT week_start, city_id, channel_no, channel_key, channel_label,
    coalesce(sum(sales_amount) FILTER (channel = retail_name), 0) AS sales,
    coalesce(sum(units_sold) FILTER (channel = retail_name), 0) AS units
FROM usable_sales, channels
GROUP BY ALL
