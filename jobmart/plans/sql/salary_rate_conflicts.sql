SELECT src_ord, salary_rate, salary_year_avg, salary_hour_avg, CASE
    WHEN salary_year_avg IS NULL AND salary_hour_avg IS NULL THEN if(salary_rate IS NULL, NULL, 'no_amount')
    WHEN salary_rate IS NULL THEN 'no_rate'
    WHEN salary_rate = 'year' AND salary_year_avg IS NULL THEN 'other_unit'
    WHEN salary_rate = 'hour' AND salary_hour_avg IS NULL THEN 'other_unit'
    WHEN salary_rate NOT IN ('year', 'hour') THEN 'other_unit'
END AS problem
FROM staging_jobs
WHERE problem IS NOT NULL
