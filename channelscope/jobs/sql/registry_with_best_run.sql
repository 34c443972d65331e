-- uses: run_summaries
SELECT model_name, version_no, run_id, source_uri, CAST(NULL AS DOUBLE) AS f1_score, false AS is_new FROM model_versions
UNION ALL
(
    SELECT 'channel_picker', (SELECT coalesce(max(version_no), 0) + 1 FROM model_versions
        WHERE model_name = 'channel_picker'),
        run_id, artifact_uri || '/model', f1_score, true
    FROM run_summaries
    WHERE f1_score IS NOT NULL
      AND experiment_id = (SELECT experiment_id FROM experiments ORDER BY last_updated_at DESC NULLS LAST,
          experiment_id LIMIT 1)
    ORDER BY f1_score DESC, run_id
    LIMIT 1
)
