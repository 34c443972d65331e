-- uses: weekly_sales_by_key
WITH factors AS (
    SELECT *
    FROM (
        SELECT week_start, city_id, max(if(isnan(avg_temp_c), NULL, avg_temp_c)) AS avg_temp_c,
            max(if(isnan(rainfall_mm), NULL, rainfall_mm)) AS rainfall_mm,
            CAST(count(festival) > 0 AS DOUBLE) AS festival
        FROM market_factors
        GROUP BY ALL
    )
    UNPIVOT INCLUDE NULLS (value FOR factor IN (avg_temp_c, rainfall_mm, festival))
)
SELECT city_id, channel_key, factor, count(value) AS weeks,
    CASE WHEN count(DISTINCT value) < 2 OR count(DISTINCT units) FILTER (value IS NOT NULL) < 2 THEN NULL
         WHEN abs(corr(value, units)) <= 1e-9 THEN 0
         ELSE corr(value, units) END AS correlation
FROM weekly_sales_by_key JOIN factors USING (week_start, city_id)
GROUP BY ALL
