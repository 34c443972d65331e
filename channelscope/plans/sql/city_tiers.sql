-- One tier per listed city.
SELECT city_id, min(city_tier) AS listed_tier FROM cities GROUP BY city_id
