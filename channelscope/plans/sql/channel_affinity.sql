-- uses: consumer_profile, channels
WITH leanings AS (
    SELECT city_id, channel_key,
        count(customer_id) FILTER (preferred_channel = consumer_name)
            / nullif(count(DISTINCT customer_id), 0) AS customer_share,
        coalesce(sum(purchase_frequency) FILTER (preferred_channel = consumer_name), 0)::BIGINT AS frequency
    FROM consumer_behavior, channels
    WHERE city_id IN (SELECT city_id FROM consumer_profile)
    GROUP BY ALL
)
SELECT *,
    (customer_share - min(customer_share) OVER peers)
        / coalesce(nullif(max(customer_share) OVER peers - min(customer_share) OVER peers, 0), 1) AS scaled_share,
    (frequency - min(frequency) OVER peers)
        / coalesce(nullif(max(frequency) OVER peers - min(frequency) OVER peers, 0), 1) AS scaled_frequency,
    0.3 * scaled_share + 0.7 * scaled_frequency AS affinity
FROM leanings
WINDOW peers AS (PARTITION BY channel_key)
