WITH
    columns(table_name, key_column, keys) AS (
        SELECT 'stg_jobs', 'job_id', list(job_id) FROM {{stg_jobs}}
        UNION ALL SELECT 'jobs', 'job_id', list(job_id) FROM jobs
        UNION ALL SELECT 'jobs', 'company_id', list(company_id) FROM jobs
        UNION ALL SELECT 'companies', 'company_id', list(company_id) FROM companies
        UNION ALL SELECT 'skills', 'skill_id', list(skill_id) FROM skills
        UNION ALL SELECT 'job_skills', 'id', list(id) FROM job_skills
    ),
    offenders(table_name, test, found) AS (
        SELECT table_name, key_column || '_not_null', len(keys) - list_count(keys) FROM columns
        UNION ALL
        SELECT table_name, key_column || '_unique', len([n FOR n IN map_values(list_histogram(keys)) IF n > 1])
        FROM columns
        WHERE (table_name, key_column) <> ('jobs', 'company_id')
    )
SELECT
    table_name || '.' || test AS check_name, table_name, ifnull(found, 0) AS observed,
    if(observed = 0, 'PASS', 'FAIL') AS status
FROM offenders
