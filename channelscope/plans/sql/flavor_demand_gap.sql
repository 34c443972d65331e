-- uses: usable_sales, flavor_answers
WITH sold AS (
    SELECT city_id, flavor, sum(units_sold) AS units
    FROM usable_sales JOIN (SELECT sku_id, min(flavor) AS flavor FROM products GROUP BY sku_id) USING (sku_id)
    WHERE flavor IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT city_id, flavor, coalesce(units, 0)::BIGINT AS total_units, coalesce(answers, 0) AS answers
    FROM sold FULL JOIN (SELECT * FROM flavor_answers WHERE answers > 0) USING (city_id, flavor)
)
SELECT *, total_units / nullif(sum(total_units) OVER city, 0) AS unit_share,
    answers / nullif(sum(answers) OVER city, 0) AS answer_share
FROM totals
WINDOW city AS (PARTITION BY city_id)
