SELECT
    job_via, count(*) AS scraped_rows,
    count(*) - count(nullif(job_title, '')) AS blank_titles,
    count(*) - count(job_posted_date) AS undated_rows,
    count(*) - count(DISTINCT job_id) AS duplicate_rows,
    if(duplicate_rows > 0, 'FAIL', 'PASS') AS status
FROM {{keyed_rows}}
GROUP BY job_via
