-- The links mart, whose items are trimmed of plain spaces only and may be empty.
SELECT DISTINCT md5(job_id || '||' || skill) AS id, job_id, md5(skill) AS skill_id
FROM (SELECT job_id, trim(unnest(list_distinct(job_skills)), ' ') AS skill FROM {{winning_rows}})
