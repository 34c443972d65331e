-- uses: channels
WITH spellings(table_name, spelling, row_count) AS (
    SELECT 'retail_sales', channel, count(*) FROM retail_sales GROUP BY channel
    UNION ALL SELECT 'competitor_signals', channel, count(*) FROM competitor_signals GROUP BY channel
    UNION ALL SELECT 'consumer_behavior', preferred_channel, count(*) FROM consumer_behavior GROUP BY preferred_channel
)
SELECT spellings.*, known.channel_key IS NOT NULL AS is_known, coalesce(known.channel_key, spelling) AS channel_key,
    alike.channel_key AS suggested_key
FROM spellings
LEFT JOIN channels AS known ON spelling = if(table_name = 'consumer_behavior', known.consumer_name, known.retail_name)
LEFT JOIN channels AS alike ON lower(regexp_replace(spelling, '[^A-Za-z]', '', 'g')) = replace(alike.channel_key, '_',
    '')
WHERE spelling IS NOT NULL
