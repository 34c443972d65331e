SELECT *, variant_count > 1 AS is_conflict
FROM (
    SELECT 'cities' AS table_name, city_id, CAST(NULL AS DATE) AS week_start, count(*) AS row_count,
        count(DISTINCT (city_name, city_tier, if(isnan(population_density), NULL, population_density),
            per_capita_income)) AS variant_count
    FROM cities
    WHERE city_id IS NOT NULL
    GROUP BY city_id
    UNION ALL
    SELECT 'market_factors', city_id, week_start, count(*),
        count(DISTINCT (if(isnan(avg_temp_c), NULL, avg_temp_c), if(isnan(rainfall_mm), NULL, rainfall_mm), festival,
            bulletin))
    FROM market_factors
    WHERE city_id IS NOT NULL AND week_start IS NOT NULL
    GROUP BY city_id, week_start
)
WHERE row_count > 1
