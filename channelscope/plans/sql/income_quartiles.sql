-- uses: city_incomes
SELECT min(income) AS lowest,
    quantile_cont(income, 0.25) AS lower_quartile,
    quantile_cont(income, 0.5) AS median,
    quantile_cont(income, 0.75) AS upper_quartile,
    max(income) AS highest
FROM city_incomes
