WITH demand AS (
    SELECT skill, date_trunc('month', job_posted_date) AS month, count(*) AS postings
    FROM {{valid_links}}
    WHERE job_posted_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.skill, strftime(now.month, '%Y-%m') AS posted_month, now.postings,
    now.postings / (SELECT count(*) FROM jobs WHERE date_trunc('month', job_posted_date) = now.month) AS share,
    ifnull(earlier.postings, 0) AS previous_postings,
    now.postings - previous_postings AS growth
FROM demand AS now
LEFT JOIN demand AS earlier ON earlier.skill = now.skill AND earlier.month + INTERVAL 1 MONTH = now.month
