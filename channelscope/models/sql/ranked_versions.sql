-- The registry with each version's recency within its model: 1 for the newest.
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, version_no DESC) AS recency
FROM model_versions
