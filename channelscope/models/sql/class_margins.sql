-- Each feature row's margin per version and class, and the class's place by margin.
-- uses: tree_walks
SELECT row_id, version_id, class_label, sum(node_value) AS margin,
    row_number() OVER (PARTITION BY row_id, version_id ORDER BY margin DESC, class_label) AS place
FROM tree_walks
WHERE is_leaf
GROUP BY row_id, version_id, class_label
