-- uses: panel_features, channels
WITH panel_rows AS (SELECT *, week_start < DATE '2024-01-01' AS sets_scale FROM panel_features)
SELECT week_start, city_id, COLUMNS('^combined_'), optimal_channel, sales_out_of_range
FROM ({{scored_panel}})
WHERE NOT sets_scale
