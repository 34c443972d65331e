-- uses: flavor_answers, city_consumers
SELECT city_id, flavor, coalesce(answers, 0) AS answers, unique_customers,
    coalesce(answers, 0) / nullif(unique_customers, 0) AS flavor_share
FROM (SELECT * FROM (SELECT DISTINCT city_id FROM flavor_answers), (SELECT DISTINCT flavor FROM flavor_answers))
LEFT JOIN flavor_answers USING (city_id, flavor)
JOIN city_consumers USING (city_id)
