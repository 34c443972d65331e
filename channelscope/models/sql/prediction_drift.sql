WITH answers AS (
    SELECT version_id, CAST(date_trunc('month', scored_at) AS DATE) AS month_start, predicted_label,
        count(DISTINCT case_id) AS label_cases
    FROM prediction_log
    WHERE predicted_label IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, coalesce(label_cases, 0) / sum(label_cases) OVER (PARTITION BY version_id, month_start) AS share
    FROM (SELECT DISTINCT version_id, month_start FROM answers)
    JOIN (SELECT DISTINCT version_id, predicted_label FROM answers) USING (version_id)
    LEFT JOIN answers USING (version_id, month_start, predicted_label)
), compared AS (
    SELECT *, first(month_start) OVER history AS baseline_month, abs(share - first(share) OVER history) AS difference
    FROM shares
    WINDOW history AS (PARTITION BY version_id, predicted_label ORDER BY month_start)
)
SELECT version_id, month_start, sum(label_cases)::BIGINT AS cases, baseline_month, sum(difference) / 2 AS shift,
    first(predicted_label ORDER BY share DESC, predicted_label) AS top_label
FROM compared
GROUP BY version_id, month_start, baseline_month
