-- uses: judged_cases, city_tiers
SELECT version_id, coalesce(listed_tier, 'unknown') AS city_tier, count(*) AS cases,
    count(*) FILTER (is_right) AS correct,
    avg(is_right::INT) AS accuracy, any_value(overall) AS version_accuracy
FROM (SELECT *, avg(is_right::INT) OVER (PARTITION BY version_id) AS overall FROM judged_cases)
LEFT JOIN city_tiers USING (city_id)
GROUP BY ALL
