SELECT 'staging_jobs' AS table_name, count(*) AS cnt FROM staging_jobs
UNION ALL SELECT table_name, row_count FROM {{check_primary_keys}}
