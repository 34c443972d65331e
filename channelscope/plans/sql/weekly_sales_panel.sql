-- uses: usable_sales
SELECT week_start, city_id,
    CAST(coalesce(sum(sales_amount) FILTER (channel = 'E Commerce'), 0) AS DECIMAL(28, 2)) AS sales_e_commerce,
    CAST(coalesce(sum(sales_amount) FILTER (channel = 'General Trade'), 0) AS DECIMAL(28, 2)) AS sales_general_trade,
    CAST(coalesce(sum(sales_amount) FILTER (channel = 'HoReCa'), 0) AS DECIMAL(28, 2)) AS sales_horeca,
    CAST(coalesce(sum(sales_amount) FILTER (channel = 'Modern Trade'), 0) AS DECIMAL(28, 2)) AS sales_modern_trade,
    CAST(coalesce(sum(sales_amount) FILTER (channel = 'Q Commerce'), 0) AS DECIMAL(28, 2)) AS sales_q_commerce,
    CAST(coalesce(sum(units_sold) FILTER (channel = 'E Commerce'), 0) AS BIGINT) AS units_e_commerce,
    CAST(coalesce(sum(units_sold) FILTER (channel = 'General Trade'), 0) AS BIGINT) AS units_general_trade,
    CAST(coalesce(sum(units_sold) FILTER (channel = 'HoReCa'), 0) AS BIGINT) AS units_horeca,
    CAST(coalesce(sum(units_sold) FILTER (channel = 'Modern Trade'), 0) AS BIGINT) AS units_modern_trade,
    CAST(coalesce(sum(units_sold) FILTER (channel = 'Q Commerce'), 0) AS BIGINT) AS units_q_commerce
FROM usable_sales
GROUP BY week_start, city_id
