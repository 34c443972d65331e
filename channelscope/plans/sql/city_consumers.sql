-- The consumer measures of every city, whether or not it has a full profile.
SELECT city_id,
    count(DISTINCT customer_id) AS unique_customers,
    count(customer_id) FILTER (preferred_channel = 'E-commerce') AS customers_e_commerce,
    count(customer_id) FILTER (preferred_channel = 'General Trade') AS customers_general_trade,
    count(customer_id) FILTER (preferred_channel = 'HoReCa') AS customers_horeca,
    count(customer_id) FILTER (preferred_channel = 'Modern Trade') AS customers_modern_trade,
    count(customer_id) FILTER (preferred_channel = 'Q-commerce') AS customers_q_commerce,
    coalesce(sum(purchase_frequency) FILTER (preferred_channel = 'E-commerce'), 0)::BIGINT AS frequency_e_commerce,
    coalesce(sum(purchase_frequency) FILTER (preferred_channel = 'General Trade'),
        0)::BIGINT AS frequency_general_trade,
    coalesce(sum(purchase_frequency) FILTER (preferred_channel = 'HoReCa'), 0)::BIGINT AS frequency_horeca,
    coalesce(sum(purchase_frequency) FILTER (preferred_channel = 'Modern Trade'), 0)::BIGINT AS frequency_modern_trade,
    coalesce(sum(purchase_frequency) FILTER (preferred_channel = 'Q-commerce'), 0)::BIGINT AS frequency_q_commerce,
    coalesce(sum(purchase_frequency), 0)::BIGINT AS total_frequency,
    count(customer_id) FILTER (price_sensitivity = 'High') / nullif(unique_customers, 0) AS high_price_share,
    median(income_level) FILTER (NOT isnan(income_level)) AS median_income,
    count(customer_id) FILTER (age_group = '18-25') / nullif(unique_customers, 0) AS age_18_25,
    count(customer_id) FILTER (age_group = '26-35') / nullif(unique_customers, 0) AS age_26_35,
    count(customer_id) FILTER (age_group = '36-45') / nullif(unique_customers, 0) AS age_36_45,
    count(customer_id) FILTER (age_group = '46-55') / nullif(unique_customers, 0) AS age_46_55,
    count(customer_id) FILTER (age_group = '55+') / nullif(unique_customers, 0) AS age_55_plus,
    least(count(preferred_channel), count(price_sensitivity), count(age_group),
        count(preferred_flavor)) > 0 AS is_profiled
FROM consumer_behavior
WHERE city_id IS NOT NULL
GROUP BY city_id
