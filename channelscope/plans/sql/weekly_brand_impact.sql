-- uses: reported_brand_impact
SELECT week_start, channel, brand, coalesce(impact, 0) AS impact
FROM (
    SELECT *
    FROM (SELECT DISTINCT week_start FROM reported_brand_impact),
         (SELECT DISTINCT channel, brand FROM reported_brand_impact)
)
LEFT JOIN reported_brand_impact USING (week_start, channel, brand)
