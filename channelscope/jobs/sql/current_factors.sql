SELECT DISTINCT ON (week_start, city_id) *
FROM (
    SELECT week_start, city_id, if(isnan(avg_temp_c), NULL, avg_temp_c) AS avg_temp_c,
        if(isnan(rainfall_mm), NULL, rainfall_mm) AS rainfall_mm,
        festival, bulletin, received_at
    FROM market_factors
)
WHERE week_start IS NOT NULL AND city_id IS NOT NULL
ORDER BY received_at DESC, avg_temp_c DESC NULLS LAST, rainfall_mm DESC NULLS LAST, festival DESC NULLS LAST,
    bulletin DESC NULLS LAST
