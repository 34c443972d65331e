-- uses: applied_versions, tree_walks
WITH staged AS (
    SELECT row_id, round_no, class_label,
        sum(node_value) OVER (PARTITION BY row_id, class_label ORDER BY round_no) AS margin
    FROM tree_walks
    WHERE is_leaf
), outcomes AS (
    SELECT round_no, first(class_label ORDER BY margin DESC, class_label) = optimal_channel AS is_right,
        -ln(sum(exp(margin)) FILTER (class_label = optimal_channel) / sum(exp(margin))) AS loss
    FROM staged JOIN feature_rows USING (row_id)
    GROUP BY row_id, round_no, optimal_channel
)
SELECT round_no, count(loss) AS holdout_rows, avg(is_right::INT) AS accuracy, avg(loss) AS log_loss,
    row_number() OVER (ORDER BY accuracy DESC, round_no) = 1 AS is_best
FROM (SELECT DISTINCT unnest(trees).round_no AS round_no FROM applied_versions)
LEFT JOIN (SELECT * FROM outcomes WHERE loss IS NOT NULL) USING (round_no)
GROUP BY round_no
