-- uses: usable_sales, consumer_profile, reported_brand_impact
SELECT *, NOT (has_city AND has_profile AND has_competitor_week) AS is_unlabelled
FROM (
    SELECT week_start, city_id,
        EXISTS (FROM cities WHERE city_id = sold.city_id) AS has_city,
        EXISTS (FROM consumer_profile WHERE city_id = sold.city_id AND unique_customers > 0) AS has_profile,
        EXISTS (FROM reported_brand_impact WHERE week_start = sold.week_start) AS has_competitor_week,
        EXISTS (FROM market_factors WHERE city_id = sold.city_id AND week_start = sold.week_start) AS has_factors
    FROM (SELECT DISTINCT week_start, city_id FROM usable_sales) AS sold
)
WHERE NOT (has_city AND has_profile AND has_competitor_week AND has_factors)
