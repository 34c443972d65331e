-- uses: weekly_labels, city_tiers
SELECT quarter_start, city_tier, optimal_channel, count(*) AS wins, count(DISTINCT city_id) AS city_count,
    count(*) / sum(count(*)) OVER (PARTITION BY quarter_start, city_tier) AS win_share
FROM (
    SELECT *, CAST(date_trunc('quarter', week_start) AS DATE) AS quarter_start,
        coalesce(listed_tier, 'unknown') AS city_tier
    FROM weekly_labels LEFT JOIN city_tiers USING (city_id)
)
GROUP BY CUBE (quarter_start, city_tier), optimal_channel
