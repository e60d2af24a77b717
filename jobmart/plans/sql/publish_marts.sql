WITH published(namespace, object_name, kind, keys) AS (
    SELECT 'staging', 'stg_jobs', 'view', list(job_id) FROM {{stg_jobs}}
    UNION ALL SELECT 'marts', 'companies', 'table', list(company_id) FROM {{model_companies}}
    UNION ALL SELECT 'marts', 'locations', 'table', list(location_id) FROM {{location_country_pairs}}
    UNION ALL SELECT 'marts', 'skills', 'table', list(skill_id) FROM {{mart_skills}}
    UNION ALL SELECT 'marts', 'jobs', 'table', list(job_id) FROM {{jobs_hashed_fk}}
    UNION ALL SELECT 'marts', 'job_skills', 'table', list(id) FROM {{mart_job_skills}}
)
SELECT
    namespace, object_name, kind,
    ifnull(len(keys), 0) AS row_count,
    ifnull(len(list_distinct(keys)), 0) AS distinct_keys
FROM published
