-- Panel rows with their scaled inputs and scores; the lists are in channel order.
-- Needs panel_rows: the rows of panel_features with a flag that says which of them set the scale.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM panel_rows
), cells AS (
    SELECT *, min(value) FILTER (sets_scale) OVER same_column AS low,
        max(value) FILTER (sets_scale) OVER same_column AS high
    FROM (SELECT row_no, sets_scale, CAST(COLUMNS('^(sales|age|impact|income)_') AS DOUBLE) FROM numbered)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no, sets_scale))))
    WINDOW same_column AS (PARTITION BY name)
), scaled_cells AS (
    SELECT *, (value - low) / if(high = low, 1, high - low) AS scaled FROM cells
), per_row AS (
    SELECT row_no, map(list(name), list(scaled)) AS scaled,
        count(*) FILTER (starts_with(name, 'sales_') AND value NOT BETWEEN low AND high)::INT AS sales_out_of_range
    FROM scaled_cells
    GROUP BY row_no
), per_channel AS (
    SELECT row_no, list(sales ORDER BY channel_no) AS scaled_sales, list(sentiment ORDER BY channel_no) AS sentiment
    FROM (
        SELECT row_no, channel_no, max(scaled) FILTER (name = 'sales_' || channel_key) AS sales,
            avg(scaled) FILTER (starts_with(name, 'impact_' || channel_key)) AS sentiment
        FROM scaled_cells, channels
        GROUP BY ALL
    )
    GROUP BY row_no
), parts AS (
    SELECT *,
        [affinity_e_commerce, affinity_general_trade, affinity_horeca, affinity_modern_trade,
            affinity_q_commerce] AS affinity,
        0.1 * scaled['income_low'] + 0.2 * scaled['income_upper_middle'] + 0.3 * scaled['income_high']
            + 0.2 * (scaled['age_18_25'] + scaled['age_26_35'])
            + 0.1 * (scaled['age_36_45'] + scaled['age_46_55'] + scaled['age_55_plus']) AS demographic_score
    FROM numbered JOIN per_row USING (row_no) JOIN per_channel USING (row_no)
), markets AS (
    SELECT *, [0.6 * affinity[i] + 0.4 * sentiment[i] FOR i IN range(1, 6)] AS market FROM parts
), totals AS (
    SELECT *, [0.4 * market[i] + 0.3 * demographic_score + 0.3 * scaled_sales[i] FOR i IN range(1, 6)] AS combined
    FROM markets
)
SELECT totals.*,
    market[1] AS market_e_commerce, market[2] AS market_general_trade, market[3] AS market_horeca,
    market[4] AS market_modern_trade, market[5] AS market_q_commerce,
    combined[1] AS combined_e_commerce, combined[2] AS combined_general_trade, combined[3] AS combined_horeca,
    combined[4] AS combined_modern_trade, combined[5] AS combined_q_commerce,
    channel_label AS optimal_channel
FROM totals
LEFT JOIN channels ON channel_no = if(list_max(combined) IS NULL, 0, list_position(combined, list_max(combined)))
