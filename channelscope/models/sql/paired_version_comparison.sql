-- uses: ranked_versions, judged_cases
WITH pairs AS (
    SELECT newer.model_name, newer.version_no AS candidate_version, older.version_no AS champion_version,
        newer.version_id AS candidate_id, older.version_id AS champion_id
    FROM ranked_versions AS newer
    JOIN ranked_versions AS older ON older.model_name = newer.model_name AND older.recency = newer.recency + 1
), shared AS (
    SELECT a.version_id AS candidate_id, b.version_id AS champion_id, a.is_right AS candidate_right,
        b.is_right AS champion_right
    FROM judged_cases AS a JOIN judged_cases AS b USING (case_id)
)
SELECT model_name, candidate_version, champion_version, count(candidate_right) AS shared_cases,
    count(*) FILTER (candidate_right > champion_right) AS only_candidate_right,
    count(*) FILTER (candidate_right < champion_right) AS only_champion_right,
    avg(candidate_right::INT) AS candidate_accuracy, avg(champion_right::INT) AS champion_accuracy,
    coalesce(candidate_accuracy > champion_accuracy, false) AS promote
FROM pairs LEFT JOIN shared USING (candidate_id, champion_id)
GROUP BY model_name, candidate_version, champion_version
