-- uses: classification_report
SELECT version_id, 'accuracy' AS metric_name,
    recall AS metric_value FROM classification_report WHERE row_kind = 'accuracy'
UNION ALL SELECT version_id, 'f1_score', f1_score FROM classification_report WHERE row_kind = 'weighted'
UNION ALL SELECT version_id, 'precision_' || class_label, precision FROM class_measures
UNION ALL SELECT version_id, 'recall_' || class_label, recall FROM class_measures
UNION ALL SELECT version_id, 'f1_score_' || class_label, f1_score FROM class_measures
