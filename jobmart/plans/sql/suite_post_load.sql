SELECT
    'staging_job_id_not_null' AS check_name, 'staging_jobs' AS table_name,
    count(*) - count(nullif(job_title, '')) AS observed, 'INFO' AS status
FROM staging_jobs
UNION ALL
SELECT 'stg_job_id_duplicates', 'staging_jobs', count(*), if(count(*) = 0, 'PASS', 'FAIL')
FROM {{dropped_postings_audit}}
UNION ALL
SELECT check_name, table_name, cnt, if(cnt > 0, 'PASS', 'FAIL')
FROM (VALUES ('jobs_count_positive', 'jobs'), ('companies_present', 'companies'), ('skills_present', 'skills'))
    AS sized(check_name, table_name)
JOIN {{table_counts}} USING (table_name)
