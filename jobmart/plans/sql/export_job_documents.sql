SELECT
    job_id, job_title, job_posted_date, salary_year_avg, company_name, location_string, country,
    ifnull(names, []) AS skills
FROM {{named_jobs}}
LEFT JOIN (SELECT job_id, list_sort(list(skill)) AS names FROM {{valid_links}} GROUP BY job_id) USING (job_id)
