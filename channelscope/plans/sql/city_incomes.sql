-- The city list with its income as a number.
SELECT city_id, city_name, city_tier,
    CASE WHEN regexp_full_match(per_capita_income, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(per_capita_income AS DOUBLE))
         THEN TRY_CAST(per_capita_income AS DOUBLE) END AS income
FROM cities
