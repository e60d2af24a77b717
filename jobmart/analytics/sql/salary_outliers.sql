WITH quartiles AS (
    SELECT role, pay[ceil(len(pay) / 4)::BIGINT] AS q1, pay[ceil(3 * len(pay) / 4)::BIGINT] AS q3
    FROM (
        SELECT job_title_short AS role, list_sort(list(salary_year_avg)) AS pay
        FROM jobs
        WHERE salary_year_avg IS NOT NULL
        GROUP BY ALL
    )
)
SELECT job_id, job_title_short, salary_year_avg, q1, q3, if(salary_year_avg < q1, 'low', 'high') AS side
FROM jobs
JOIN (SELECT *, 1.5 * (q3::DECIMAL(30, 4) - q1) AS reach FROM quartiles) ON job_title_short IS NOT DISTINCT FROM role
WHERE salary_year_avg NOT BETWEEN q1 - reach AND q3 + reach
