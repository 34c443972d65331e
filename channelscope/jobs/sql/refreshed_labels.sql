-- uses: first_published_labels, scored_city_weeks
SELECT week_start, city_id, optimal_channel,
    CASE WHEN first_published_labels.city_id IS NULL THEN 'inserted'
         WHEN old_channel IS DISTINCT FROM optimal_channel THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM scored_city_weeks LEFT JOIN first_published_labels USING (week_start, city_id)
