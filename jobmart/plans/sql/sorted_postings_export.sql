SELECT
    src_ord,
    row_number() OVER (ORDER BY company_name NULLS LAST, job_posted_date DESC NULLS LAST, src_ord) AS row_no,
    company_name, job_posted_date
FROM staging_jobs
