-- uses: applied_versions, class_margins
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature)::INT AS place,
    predicted_label, feature, contribution
FROM (
    SELECT row_id, class_label AS predicted_label, tested AS feature, sum(credit) AS contribution
    FROM tree_walks SEMI JOIN (SELECT * FROM class_margins WHERE place = 1) USING (row_id, class_label)
    GROUP BY ALL
)
WHERE contribution > 0
QUALIFY place <= 3
