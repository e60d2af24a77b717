SELECT DISTINCT md5(job_location) AS location_id, job_location AS location_string, job_country AS country
FROM {{winning_rows}}
WHERE job_location IS NOT NULL
