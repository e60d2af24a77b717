SELECT
    dimension, member, count(*) AS postings,
    avg(salary_year_avg) AS avg_year, min(salary_year_avg) AS min_year, max(salary_year_avg) AS max_year,
    avg(salary_hour_avg) AS avg_hour, min(salary_hour_avg) AS min_hour, max(salary_hour_avg) AS max_hour
FROM (
    SELECT
        salary_year_avg, salary_hour_avg, company_name AS company, location_string AS location, country,
        strftime(job_posted_date, '%Y-%m') AS month, flags_key::VARCHAR AS flags
    FROM {{named_jobs}}
) UNPIVOT INCLUDE NULLS (member FOR dimension IN (company, location, country, month, flags))
GROUP BY dimension, member
