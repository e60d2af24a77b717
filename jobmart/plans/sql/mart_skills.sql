-- The skills mart, whose items are not trimmed and may be empty.
SELECT DISTINCT md5(skill) AS skill_id, skill
FROM (SELECT unnest(list_distinct(job_skills)) AS skill FROM {{winning_rows}})
