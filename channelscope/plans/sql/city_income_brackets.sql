-- uses: income_quartiles
SELECT city_id, city_name, city_tier, income,
    ['Low', 'Lower Middle', 'Upper Middle', 'High'][bracket_no] AS income_bracket,
    [lower_quartile, median, upper_quartile, highest][bracket_no] AS bracket_upper,
    coalesce(bracket_no = 1, false) AS income_low,
    coalesce(bracket_no = 2, false) AS income_lower_middle,
    coalesce(bracket_no = 3, false) AS income_upper_middle,
    coalesce(bracket_no = 4, false) AS income_high
FROM (
    SELECT *, 1 + (income > lower_quartile)::INT + (income > median)::INT + (income > upper_quartile)::INT AS bracket_no
    FROM city_incomes, income_quartiles
)
