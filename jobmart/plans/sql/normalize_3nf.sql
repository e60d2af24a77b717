SELECT
    job_id, job_title, job_posted_date, md5(company_name) AS company_id, company_name,
    md5(job_location) AS location_id, job_location AS location_string,
    CASE WHEN job_location IS NOT NULL THEN min(job_country) OVER (PARTITION BY job_location) END AS country,
    skills
FROM {{winning_rows}}
