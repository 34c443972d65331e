-- uses: channels, city_incomes
WITH counts AS (
    SELECT 'retail_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM retail_sales
    UNION ALL BY NAME
    SELECT 'cities' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(population_density), NULL, population_density) AS population_density) FROM cities)
    UNION ALL BY NAME
    SELECT 'consumer_behavior' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(income_level), NULL, income_level) AS income_level) FROM consumer_behavior)
    UNION ALL BY NAME
    SELECT 'competitor_signals' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (if(isnan(share_of_voice), NULL, share_of_voice) AS share_of_voice,
            if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score)
        FROM competitor_signals
    )
    UNION ALL BY NAME
    SELECT 'market_factors' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (if(isnan(avg_temp_c), NULL, avg_temp_c) AS avg_temp_c,
            if(isnan(rainfall_mm), NULL, rainfall_mm) AS rainfall_mm)
        FROM market_factors
    )
), invalid(table_name, column_name, faults) AS (
    SELECT 'retail_sales', 'sale_date', count(*) FROM retail_sales
    WHERE NOT regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR sale_date <> coalesce(CAST(TRY_CAST(sale_date AS DATE) AS VARCHAR), '')
    UNION ALL SELECT 'retail_sales', 'channel', count(*) FROM retail_sales
    WHERE channel NOT IN (SELECT retail_name FROM channels)
    UNION ALL SELECT 'cities', 'per_capita_income', count(per_capita_income) - (SELECT count(income) FROM city_incomes)
    FROM cities
    UNION ALL SELECT 'consumer_behavior', 'preferred_channel', count(*) FROM consumer_behavior
    WHERE preferred_channel NOT IN (SELECT consumer_name FROM channels)
    UNION ALL SELECT 'consumer_behavior', 'age_group', count(*) FROM consumer_behavior
    WHERE age_group NOT IN ('18-25', '26-35', '36-45', '46-55', '55+')
    UNION ALL SELECT 'competitor_signals', 'channel', count(*) FROM competitor_signals
    WHERE channel NOT IN (SELECT retail_name FROM channels)
    UNION ALL SELECT 'competitor_signals', 'week_start', count(*) FROM competitor_signals WHERE isodow(week_start) <> 1
    UNION ALL SELECT 'market_factors', 'week_start', count(*) FROM market_factors WHERE isodow(week_start) <> 1
)
SELECT table_name, column_name, row_count, row_count - present AS missing_count, coalesce(faults, 0) AS invalid_count
FROM (SELECT * FROM counts UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count)))))
LEFT JOIN invalid USING (table_name, column_name)
WHERE column_name <> 'received_at'
