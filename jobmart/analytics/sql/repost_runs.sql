WITH
    paused AS (
        SELECT *, job_posted_date > lag(job_posted_date) OVER vacancy + INTERVAL 720 HOURS AS starts_run
        FROM jobs
        WHERE COLUMNS(['company_id', 'job_title', 'location_id', 'job_posted_date']) IS NOT NULL
        WINDOW vacancy AS (PARTITION BY company_id, job_title, location_id ORDER BY job_posted_date, job_id)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (starts_run) OVER (
            PARTITION BY company_id, job_title, location_id ORDER BY job_posted_date, job_id
        ) AS run
        FROM paused
    )
SELECT
    first(job_id ORDER BY job_posted_date, job_id) AS first_job_id, company_id, job_title, location_id,
    count(*) AS postings, min(job_posted_date) AS first_posted, max(job_posted_date) AS last_posted
FROM numbered
GROUP BY company_id, job_title, location_id, run
HAVING count(*) > 1
