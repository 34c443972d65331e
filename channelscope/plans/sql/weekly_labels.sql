-- uses: scored_city_weeks
SELECT week_start, city_id, optimal_channel FROM scored_city_weeks WHERE optimal_channel IS NOT NULL
