-- Sales rows with a city, a channel and a valid date other than the excluded one.
SELECT *, CAST(date_trunc('week', sale_day) AS DATE) AS week_start
FROM (SELECT *, TRY_CAST(sale_date AS DATE) AS sale_day FROM retail_sales)
WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND sale_day >= DATE '0001-01-01' AND sale_day <> DATE '2023-01-01'
  AND city_id IS NOT NULL AND channel IS NOT NULL
