SELECT
    if(grouping(job_title_short) = 1, 'all', 'role') AS scope, job_title_short,
    avg(salary_year_avg) FILTER (job_work_from_home) AS remote_avg,
    avg(salary_year_avg) AS overall_avg,
    remote_avg - overall_avg AS premium
FROM jobs
GROUP BY ROLLUP (job_title_short)
