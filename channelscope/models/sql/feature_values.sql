-- The feature table in long form, with NaN made null.
SELECT row_id, week_start, feature, if(isnan(value), NULL, value) AS value
FROM (SELECT feature_rows.* FROM (SELECT 'keeps a row when the table is empty') LEFT JOIN feature_rows ON true)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, week_start, city_id, city_tier,
    optimal_channel))))
