WITH shown(table_name, number, row_key, detail) AS (
    SELECT 'staging_jobs', src_ord, src_ord::VARCHAR, job_title FROM staging_jobs
    UNION ALL SELECT 'companies', 0, company_id, company_name FROM companies
    UNION ALL SELECT 'locations', 0, location_id, country FROM locations
    UNION ALL SELECT 'skills', 0, skill_id, skill FROM skills
    UNION ALL SELECT 'jobs', 0, job_id, job_title FROM jobs
    UNION ALL SELECT 'job_skills', 0, id, skill_id FROM job_skills
)
SELECT
    table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY number, row_key, detail NULLS LAST))::INTEGER AS row_no,
    row_key, detail
FROM shown
QUALIFY row_no <= 5
