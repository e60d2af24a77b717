SELECT
    job_id, company_name, location_string,
    (SELECT min(country) FROM locations WHERE location_string = job.location_string) AS country,
    year(job_posted_date)::INTEGER AS year,
    quarter(job_posted_date)::INTEGER AS quarter,
    month(job_posted_date)::INTEGER AS month,
    isodow(job_posted_date)::INTEGER AS day_of_week,
    job_work_from_home IS TRUE AS is_remote,
    job_no_degree_mention IS TRUE AS no_degree_mention,
    job_health_insurance IS TRUE AS health_insurance,
    salary_year_avg, salary_hour_avg, skill_count
FROM {{named_jobs}} AS job JOIN {{skills_per_job}} USING (job_id)
