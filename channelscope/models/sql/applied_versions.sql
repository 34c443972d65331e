-- The version that most queries apply: the newest of the main model.
-- uses: ranked_versions
SELECT * FROM ranked_versions WHERE model_name = 'channel_picker' AND recency = 1
