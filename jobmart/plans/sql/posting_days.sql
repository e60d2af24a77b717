-- Every calendar day from the earliest posting to the latest.
SELECT
    unnest(generate_series(min(job_posted_date)::DATE, max(job_posted_date)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM jobs
