SELECT 'locations.location_id' AS column_name, count(*) AS values_before, count(DISTINCT location_id) AS values_after
FROM locations
UNION ALL
SELECT 'jobs.company_id', count(company_id), count(company_name) FROM {{named_jobs}}
UNION ALL
SELECT 'jobs.location_id', count(location_id), count(location_string) FROM {{named_jobs}}
UNION ALL
SELECT 'job_skills.id', (SELECT count(*) FROM job_skills), count(*) FROM {{valid_links}}
