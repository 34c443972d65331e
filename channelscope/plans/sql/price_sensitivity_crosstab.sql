-- uses: city_consumers
WITH counts AS (
    SELECT city_id, price_sensitivity, count(customer_id) AS answers
    FROM consumer_behavior
    WHERE city_id IS NOT NULL AND price_sensitivity IS NOT NULL
    GROUP BY ALL
)
SELECT city_id, price_sensitivity, coalesce(answers, 0) AS answers,
    coalesce(answers, 0) / nullif(unique_customers, 0) AS customer_share
FROM (SELECT * FROM (SELECT DISTINCT city_id FROM counts), (SELECT price_sensitivity FROM counts UNION SELECT 'High'))
LEFT JOIN counts USING (city_id, price_sensitivity)
JOIN city_consumers USING (city_id)
