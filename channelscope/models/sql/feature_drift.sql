-- uses: feature_values
WITH periods AS (
    SELECT feature, value, week_start < DATE '2022-01-01' AS is_baseline FROM feature_values
), shares AS (
    SELECT *,
        count(value) FILTER (is_baseline) OVER so_far
            / nullif(count(value) FILTER (is_baseline) OVER whole, 0) AS earlier,
        count(value) FILTER (NOT is_baseline) OVER so_far
            / nullif(count(value) FILTER (NOT is_baseline) OVER whole, 0) AS later
    FROM periods
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
    count(value) FILTER (is_baseline) AS baseline_count, count(value) FILTER (NOT is_baseline) AS current_count,
    count(*) FILTER (is_baseline AND value IS NULL) AS baseline_missing,
    count(*) FILTER (NOT is_baseline AND value IS NULL) AS current_missing,
    avg(value) FILTER (is_baseline) AS baseline_mean, avg(value) FILTER (NOT is_baseline) AS current_mean,
    max(abs(earlier - later)) AS ks_distance
FROM shares
GROUP BY feature
