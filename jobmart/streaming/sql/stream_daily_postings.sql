SELECT
    job_posted_date::DATE AS posted_day, job_country,
    count(*) AS scraped_rows, count(DISTINCT job_id) AS postings
FROM {{keyed_rows}}
GROUP BY ALL
