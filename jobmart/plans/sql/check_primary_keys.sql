WITH counts(table_name, key_column, row_count, filled, distinct_keys) AS (
    SELECT 'companies', 'company_id', count(*), count(company_id), count(DISTINCT company_id) FROM companies
    UNION ALL
    SELECT 'locations', 'location_id', count(*), count(location_id), count(DISTINCT location_id) FROM locations
    UNION ALL SELECT 'skills', 'skill_id', count(*), count(skill_id), count(DISTINCT skill_id) FROM skills
    UNION ALL SELECT 'jobs', 'job_id', count(*), count(job_id), count(DISTINCT job_id) FROM jobs
    UNION ALL SELECT 'job_skills', 'id', count(*), count(id), count(DISTINCT id) FROM job_skills
)
SELECT
    table_name, key_column, row_count, row_count - filled AS null_keys, distinct_keys,
    if(row_count = distinct_keys, 'PASS', 'FAIL') AS status
FROM counts
