-- The answers of identified customers per city and flavor that occur together.
SELECT city_id, preferred_flavor AS flavor, count(customer_id) AS answers
FROM consumer_behavior
WHERE city_id IS NOT NULL AND preferred_flavor IS NOT NULL
GROUP BY ALL
