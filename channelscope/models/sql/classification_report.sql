-- uses: class_measures
SELECT version_id, 'class' AS row_kind, class_label, precision, recall, f1_score, support FROM class_measures
UNION ALL
SELECT version_id, 'macro', NULL, avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM class_measures GROUP BY version_id
UNION ALL
SELECT version_id, 'weighted', NULL, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM class_measures GROUP BY version_id
UNION ALL
SELECT version_id, 'accuracy', NULL, avg(is_right::INT), avg(is_right::INT), avg(is_right::INT), count(*)
FROM judged_cases GROUP BY version_id
