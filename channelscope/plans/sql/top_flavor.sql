-- uses: flavor_answers
SELECT city_id, min(flavor) AS top_flavor, answers, count(*) AS tied_flavors
FROM (SELECT * FROM flavor_answers QUALIFY answers = max(answers) OVER (PARTITION BY city_id))
GROUP BY city_id, answers
