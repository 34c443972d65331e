-- The summed impact of each week, channel and brand that occur together.
-- uses: competitor_impact
SELECT week_start, channel, brand, count(*) AS reports, count(impact) AS complete_reports,
    coalesce(sum(impact), 0) AS impact
FROM competitor_impact
WHERE week_start IS NOT NULL AND channel IS NOT NULL AND brand IS NOT NULL
GROUP BY ALL
