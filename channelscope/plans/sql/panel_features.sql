-- uses: weekly_sales_panel, city_income_brackets, channel_affinity, reported_brand_impact
WITH leanings AS (
    SELECT city_id, list(scaled_frequency ORDER BY channel_no) AS frequency,
        list(affinity ORDER BY channel_no) AS affinity
    FROM channel_affinity JOIN channels USING (channel_key)
    GROUP BY city_id
), impacts AS (
    SELECT week_start,
        sum(if(channel = 'E Commerce' AND brand = 'Amazon Solimo', impact, 0)) AS impact_e_commerce_amazon_solimo,
        sum(if(channel = 'E Commerce' AND brand = 'Minute Maid', impact, 0)) AS impact_e_commerce_minute_maid,
        sum(if(channel = 'E Commerce' AND brand = 'Real Fruit Juice', impact, 0)) AS impact_e_commerce_real_fruit_juice,
        sum(if(channel = 'General Trade' AND brand = 'Minute Maid', impact, 0)) AS impact_general_trade_minute_maid,
        sum(if(channel = 'General Trade' AND brand = 'Paper Boat', impact, 0)) AS impact_general_trade_paper_boat,
        sum(if(channel = 'HoReCa' AND brand = 'B Natural', impact, 0)) AS impact_horeca_b_natural,
        sum(if(channel = 'HoReCa' AND brand = 'Minute Maid', impact, 0)) AS impact_horeca_minute_maid,
        sum(if(channel = 'HoReCa' AND brand = 'Paper Boat', impact, 0)) AS impact_horeca_paper_boat,
        sum(if(channel = 'Modern Trade' AND brand = 'B Natural', impact, 0)) AS impact_modern_trade_b_natural,
        sum(if(channel = 'Modern Trade' AND brand = 'Minute Maid', impact, 0)) AS impact_modern_trade_minute_maid,
        sum(if(channel = 'Q Commerce' AND brand = 'Minute Maid', impact, 0)) AS impact_q_commerce_minute_maid,
        sum(if(channel = 'Q Commerce' AND brand = 'Tropicana', impact, 0)) AS impact_q_commerce_tropicana
    FROM reported_brand_impact
    GROUP BY week_start
)
SELECT weekly_sales_panel.*,
    city_name, city_tier, income_low, income_lower_middle, income_upper_middle, income_high,
    unique_customers,
    customers_e_commerce, customers_general_trade, customers_horeca, customers_modern_trade, customers_q_commerce,
    frequency[1] AS frequency_e_commerce, frequency[2] AS frequency_general_trade, frequency[3] AS frequency_horeca,
    frequency[4] AS frequency_modern_trade, frequency[5] AS frequency_q_commerce,
    total_frequency, high_price_share, median_income, age_18_25, age_26_35, age_36_45, age_46_55, age_55_plus,
    affinity[1] AS affinity_e_commerce, affinity[2] AS affinity_general_trade, affinity[3] AS affinity_horeca,
    affinity[4] AS affinity_modern_trade, affinity[5] AS affinity_q_commerce,
    impacts.* EXCLUDE (week_start),
    if(isnan(avg_temp_c), NULL, avg_temp_c) AS avg_temp_c, if(isnan(rainfall_mm), NULL, rainfall_mm) AS rainfall_mm,
    festival, bulletin
FROM weekly_sales_panel
LEFT JOIN city_income_brackets USING (city_id)
LEFT JOIN consumer_profile USING (city_id)
LEFT JOIN leanings USING (city_id)
LEFT JOIN impacts USING (week_start)
LEFT JOIN market_factors USING (week_start, city_id)
