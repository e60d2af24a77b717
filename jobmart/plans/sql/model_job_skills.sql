SELECT md5(job_id || '||' || skill) AS id, job_id, md5(skill) AS skill_id
FROM (SELECT job_id, unnest(skills) AS skill FROM {{winning_rows}})
