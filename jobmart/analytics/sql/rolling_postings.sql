WITH dated AS (
    SELECT job_title_short AS role, job_posted_date::DATE AS posted FROM jobs WHERE job_posted_date IS NOT NULL
)
SELECT
    job_title_short, day AS posted_day,
    count(*) FILTER (posted = day) AS postings,
    count(*) FILTER (posted > day - 7) AS postings_7d,
    count(posted) AS postings_28d
FROM (FROM (SELECT DISTINCT role AS job_title_short FROM dated), {{posting_days}})
LEFT JOIN dated ON role IS NOT DISTINCT FROM job_title_short AND posted BETWEEN day - 27 AND day
GROUP BY job_title_short, day
