SELECT
    time_level, place_level,
    CASE time_level
        WHEN 'year' THEN strftime(job_posted_date, '%Y')
        WHEN 'quarter' THEN strftime(job_posted_date, '%Y-Q') || quarter(job_posted_date)
        WHEN 'month' THEN strftime(job_posted_date, '%Y-%m')
    END AS period,
    if(place_level = 'country', job.country, NULL) AS country,
    count(*) AS postings,
    count(*) FILTER (job_work_from_home) AS remote_postings
FROM {{named_jobs}} AS job,
    (VALUES ('all'), ('year'), ('quarter'), ('month')) AS times(time_level),
    (VALUES ('all'), ('country')) AS places(place_level)
GROUP BY 1, 2, 3, 4
