SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'locations' AS table_name, location_id AS key_value FROM locations
    UNION ALL SELECT 'staging_jobs', job_id FROM {{keyed_rows}}
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
