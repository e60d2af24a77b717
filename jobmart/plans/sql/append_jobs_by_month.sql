SELECT
    ifnull(strftime(job_posted_date, '%Y-%m'), 'unknown') AS posted_month,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT job_posted_date, false AS is_new FROM jobs
    UNION ALL SELECT job_posted_date, true FROM {{model_jobs}} ANTI JOIN jobs USING (job_id)
)
GROUP BY ALL
