SELECT job_id, job_via, job_posted_date, company_name, job_location AS location_string, skills
FROM {{winning_rows}}
