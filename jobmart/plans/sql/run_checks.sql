WITH
    titles AS (
        SELECT try_cast(regexp_extract(job_title, '^[+-]?\d+$') AS BIGINT) AS number
        FROM staging_jobs
        WHERE job_title IS NOT NULL
    ),
    measures(check_name, table_name, observed, passes) AS (
        SELECT 'enough_jobs', 'jobs', count(*) AS n, n >= 1 FROM jobs
        UNION ALL SELECT 'dated_jobs', 'jobs', count(*) AS n, n = 0 FROM jobs WHERE job_posted_date IS NULL
        UNION ALL
        SELECT 'positive_pay', 'staging_jobs', count(*) AS n, n = 0 FROM staging_jobs WHERE salary_year_avg <= 0
        UNION ALL
        SELECT 'unique_locations', 'locations', count(*) AS n, n = 0
        FROM {{repeated_keys}}
        WHERE table_name = 'locations'
        UNION ALL SELECT 'absent_table', 'job_archive', NULL, NULL
        UNION ALL SELECT 'absent_column', 'jobs', NULL, NULL
        UNION ALL
        SELECT 'numeric_titles', 'staging_jobs', if(count(number) = count(*), ifnull(max(number), 0), NULL) AS n, n >= 0
        FROM titles
    )
SELECT * EXCLUDE (passes), CASE passes WHEN true THEN 'PASS' WHEN false THEN 'FAIL' ELSE 'ERROR' END AS status
FROM measures
