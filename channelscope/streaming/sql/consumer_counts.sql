-- uses: city_consumers
SELECT city_id, unique_customers, COLUMNS('^customers_'), total_frequency, high_price_share FROM city_consumers
