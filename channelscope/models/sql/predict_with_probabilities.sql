-- uses: applied_versions, class_margins
SELECT row_id,
    max(class_label) FILTER (place = 1) AS predicted_label, max(code) FILTER (place = 1)::INT AS predicted_code,
    max(chance) FILTER (place = 1) AS probability,
    max(class_label) FILTER (place = 2) AS runner_up_label, max(chance) FILTER (place = 2) AS runner_up_probability
FROM (
    SELECT *, exp(margin) / sum(exp(margin)) OVER (PARTITION BY row_id) AS chance,
        row_number() OVER (PARTITION BY row_id ORDER BY class_label) - 1 AS code
    FROM class_margins
)
GROUP BY row_id
