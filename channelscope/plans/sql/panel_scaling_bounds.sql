-- uses: panel_features
SELECT column_name, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT CAST(COLUMNS('^(sales_.*|age_.*|impact_.*|income_(low|upper_middle|high))$') AS DOUBLE)
    FROM (SELECT 'keeps a row when the panel is empty') LEFT JOIN panel_features ON true
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
