SELECT
    skill, count(*) AS scraped_rows, min(job_posted_date) AS first_posted, max(job_posted_date) AS last_posted,
    skill NOT IN (SELECT skill FROM skills) AS is_new
FROM (SELECT job_posted_date, unnest(skills) AS skill FROM {{keyed_rows}})
GROUP BY skill
