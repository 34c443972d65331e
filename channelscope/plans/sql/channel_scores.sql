-- uses: panel_rows, scored_panel
SELECT week_start, city_id, demographic_score, COLUMNS('^market_'), COLUMNS('^combined_'), optimal_channel
FROM scored_panel
