SELECT src_ord, reasons = '' AS accepted, nullif(reasons, '') AS reasons
FROM (
    SELECT src_ord, concat_ws(
        ',',
        CASE WHEN ifnull(job_title, '') = '' THEN 'blank_title' END,
        CASE WHEN ifnull(company_name, '') = '' THEN 'blank_company' END,
        CASE WHEN job_posted_date IS NULL THEN 'no_date' END
    ) AS reasons
    FROM staging_jobs
)
