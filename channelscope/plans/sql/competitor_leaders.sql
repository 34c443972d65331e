WITH brands AS (
    SELECT week_start, channel, brand, sum(mentions_count)::BIGINT AS mentions,
        avg(if(isnan(sentiment_score), NULL, sentiment_score)) AS sentiment
    FROM competitor_signals
    WHERE week_start IS NOT NULL AND channel IS NOT NULL AND brand IS NOT NULL AND mentions_count IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT week_start, channel, brand AS leader, mentions AS leader_mentions,
        mentions / nullif(sum(mentions) OVER rivals, 0) AS mention_share,
        count(*) OVER rivals AS brand_count, sentiment AS leader_sentiment
    FROM brands
    WINDOW rivals AS (PARTITION BY week_start, channel)
    QUALIFY row_number() OVER (rivals ORDER BY mentions DESC, brand) = 1
)
SELECT this_week.*, this_week.leader <> last_week.leader AS lead_changed
FROM leaders AS this_week
LEFT JOIN leaders AS last_week ON last_week.channel = this_week.channel
    AND last_week.week_start = this_week.week_start - 7
