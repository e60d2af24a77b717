WITH links AS (
    SELECT job_id, skill, count(*) OVER (PARTITION BY skill) AS skill_jobs
    FROM (SELECT DISTINCT job_id, skill FROM {{valid_links}})
)
SELECT
    a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings,
    count(*) * (SELECT count(DISTINCT job_id) FROM links) / (a.skill_jobs * b.skill_jobs) AS lift
FROM links AS a JOIN links AS b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.skill_jobs, b.skill_jobs
