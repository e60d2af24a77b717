WITH
    all_companies AS (
        FROM companies UNION ALL FROM {{model_companies}} ANTI JOIN companies USING (company_id)
    ),
    all_locations AS (
        FROM locations UNION ALL FROM {{model_locations}} ANTI JOIN locations USING (location_id)
    ),
    all_skills AS (FROM skills UNION ALL FROM {{model_skills}} ANTI JOIN skills USING (skill_id)),
    all_links AS (FROM job_skills UNION ALL FROM {{model_job_skills}} ANTI JOIN job_skills USING (id)),
    all_jobs AS (
        SELECT *, false AS is_new FROM jobs
        UNION ALL SELECT *, true FROM {{model_jobs}} ANTI JOIN jobs USING (job_id)
    )
SELECT
    job_id, is_new, job_via, salary_year_avg,
    (SELECT min(company_name) FROM all_companies WHERE company_id = job.company_id) AS company_name,
    (SELECT min(location_string) FROM all_locations WHERE location_id = job.location_id) AS location_string,
    (SELECT count(*) FROM all_links JOIN all_skills USING (skill_id) WHERE job_id = job.job_id) AS skill_links
FROM all_jobs AS job
