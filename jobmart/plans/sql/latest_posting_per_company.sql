SELECT DISTINCT ON (company_name) company_name, src_ord, job_title, job_location, job_posted_date
FROM staging_jobs
WHERE company_name IS NOT NULL
ORDER BY company_name, job_posted_date DESC NULLS LAST, src_ord
