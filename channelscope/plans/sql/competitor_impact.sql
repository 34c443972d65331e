SELECT week_start, channel, brand, feed_id,
    (mentions - min(mentions) OVER ())
        / coalesce(nullif(max(mentions) OVER () - min(mentions) OVER (), 0), 1) AS scaled_mentions,
    (voice - min(voice) OVER ()) / coalesce(nullif(max(voice) OVER () - min(voice) OVER (), 0), 1) AS scaled_voice,
    (sentiment - min(sentiment) OVER ())
        / coalesce(nullif(max(sentiment) OVER () - min(sentiment) OVER (), 0), 1) AS scaled_sentiment,
    scaled_mentions + scaled_voice AS intensity,
    scaled_sentiment * intensity AS impact
FROM (
    SELECT *, CAST(mentions_count AS DOUBLE) AS mentions,
        if(isnan(share_of_voice), NULL, share_of_voice) AS voice,
        if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment
    FROM competitor_signals
)
