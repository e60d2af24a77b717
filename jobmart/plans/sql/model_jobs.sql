SELECT
    job_id, job_title, job_title_short, md5(company_name) AS company_id, md5(job_location) AS location_id,
    job_via, job_schedule_type, job_work_from_home, job_posted_date, job_no_degree_mention,
    job_health_insurance, salary_rate, salary_year_avg, salary_hour_avg, search_location
FROM {{stg_jobs}}
