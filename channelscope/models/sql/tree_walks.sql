-- Every node that a feature row visits in a tree, with the feature tested on the way there and the change in value.
-- Needs applied_versions: the registry rows whose trees are walked.
-- uses: feature_values
WITH RECURSIVE forest AS (
    SELECT version_id, round_no, class_label, generate_subscripts(nodes, 1) - 1 AS node_no,
        unnest(nodes, recursive := true)
    FROM (SELECT version_id, unnest(trees, max_depth := 2) FROM applied_versions)
), visits AS (
    SELECT row_id, forest.*, CAST(NULL AS VARCHAR) AS tested, CAST(0 AS DOUBLE) AS credit
    FROM feature_rows, forest
    WHERE node_no = 0
    UNION ALL
    SELECT step.row_id, child.*, step.feature, child.node_value - step.node_value
    FROM (
        SELECT *, CASE WHEN value IS NULL THEN if_missing WHEN value < threshold THEN if_below ELSE if_not_below END
            AS target
        FROM visits JOIN feature_values USING (row_id, feature)
    ) AS step
    JOIN forest AS child ON child.version_id = step.version_id AND child.round_no = step.round_no
        AND child.class_label = step.class_label AND child.node_no = step.target
)
SELECT row_id, version_id, round_no, class_label, feature IS NULL AS is_leaf, node_value, tested, credit FROM visits
