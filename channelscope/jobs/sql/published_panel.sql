-- uses: panel_rows, scored_panel
SELECT week_start, city_id,
    scaled_sales[1] AS sales_e_commerce, scaled_sales[2] AS sales_general_trade, scaled_sales[3] AS sales_horeca,
    scaled_sales[4] AS sales_modern_trade, scaled_sales[5] AS sales_q_commerce,
    COLUMNS('^units_'), nullif(city_name, '') AS city_name, nullif(city_tier, '') AS city_tier,
    scaled['income_low'] AS income_low, income_lower_middle,
    scaled['income_upper_middle'] AS income_upper_middle, scaled['income_high'] AS income_high,
    unique_customers, COLUMNS('^customers_'), COLUMNS('^frequency_'), total_frequency, high_price_share, median_income,
    scaled['age_18_25'] AS age_18_25, scaled['age_26_35'] AS age_26_35, scaled['age_36_45'] AS age_36_45,
    scaled['age_46_55'] AS age_46_55, scaled['age_55_plus'] AS age_55_plus,
    avg_temp_c, rainfall_mm, nullif(festival, '') AS festival, nullif(bulletin, '') AS bulletin,
    demographic_score, COLUMNS('^market_'), COLUMNS('^combined_'), optimal_channel
FROM scored_panel
