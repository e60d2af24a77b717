WITH job_keys AS (FROM {{check_primary_keys}} WHERE table_name = 'jobs')
SELECT check_name, table_name, cnt AS observed, if(cnt > 0, 'PASS', 'FAIL') AS status
FROM (VALUES ('staging_jobs_present', 'staging_jobs'), ('companies_count_positive', 'companies'))
    AS sized(check_name, table_name)
JOIN {{table_counts}} USING (table_name)
UNION ALL SELECT 'jobs_not_null_id', table_name, null_keys, if(null_keys = 0, 'PASS', 'FAIL') FROM job_keys
UNION ALL SELECT 'jobs_unique_ids', table_name, row_count - distinct_keys, status FROM job_keys
