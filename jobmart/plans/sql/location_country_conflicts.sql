SELECT
    job_location, count(DISTINCT job_country) AS country_count, count(*) AS row_count,
    min(job_country) AS least_country,
    first(job_country ORDER BY pair_rows DESC, job_country) AS commonest_country,
    count(*) FILTER (job_country <> least) AS misplaced_rows
FROM (
    SELECT
        job_location, job_country,
        count(*) OVER (PARTITION BY job_location, job_country) AS pair_rows,
        min(job_country) OVER (PARTITION BY job_location) AS least
    FROM staging_jobs
    WHERE job_location IS NOT NULL AND job_country IS NOT NULL
)
GROUP BY job_location
HAVING country_count > 1
