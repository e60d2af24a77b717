SELECT job_id, count(id) AS skill_count
FROM jobs LEFT JOIN (FROM job_skills SEMI JOIN skills USING (skill_id)) USING (job_id)
GROUP BY job_id
