WITH marked AS (
    SELECT row_id, city_tier, optimal_channel,
        optimal_channel IS NOT NULL AND week_start < DATE '2022-07-01' AS is_fit_row,
        list_value(*COLUMNS(* EXCLUDE (row_id, week_start, city_id, city_tier, optimal_channel))) AS numbers
    FROM feature_rows
), cells AS (
    SELECT row_id, is_fit_row, generate_subscripts(numbers, 1) AS place, unnest(numbers) AS value FROM marked
), filled AS (
    SELECT row_id, place,
        coalesce(if(isnan(value), NULL, value),
            avg(if(isnan(value), NULL, value)) FILTER (is_fit_row) OVER (PARTITION BY place), 0) AS value
    FROM cells
), seen AS (
    SELECT coalesce(list_sort(list_distinct(list(city_tier))), []) AS tiers,
        list_sort(list_distinct(list(optimal_channel))) AS classes
    FROM marked
    WHERE is_fit_row
)
SELECT row_id, is_fit_row, list_append(vector, coalesce(list_position(tiers, city_tier) - 1, len(tiers))) AS features,
    (list_position(classes, optimal_channel) - 1)::INT AS label_code
FROM marked JOIN (SELECT row_id, list(value ORDER BY place) AS vector FROM filled GROUP BY row_id) USING (row_id), seen
