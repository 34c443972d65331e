-- One scored row per week and city.
-- uses: panel_rows, scored_panel
SELECT DISTINCT ON (week_start, city_id)
    week_start, city_id, optimal_channel, demographic_score, affinity, sentiment, scaled_sales, combined
FROM scored_panel
