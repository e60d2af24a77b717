WITH sides(table_name, side, row_key, content) AS (
    SELECT 'locations', 'marts', location_id, to_json(t) FROM {{location_country_pairs}} t
    UNION ALL SELECT 'locations', 'model', location_id, to_json(t) FROM {{model_locations}} t
    UNION ALL SELECT 'skills', 'marts', skill_id, to_json(t) FROM {{mart_skills}} t
    UNION ALL SELECT 'skills', 'model', skill_id, to_json(t) FROM {{model_skills}} t
    UNION ALL SELECT 'jobs', 'marts', job_id, to_json(t) FROM {{jobs_hashed_fk}} t
    UNION ALL SELECT 'jobs', 'model', job_id, to_json(t) FROM {{model_jobs}} t
    UNION ALL SELECT 'job_skills', 'marts', id, to_json(t) FROM {{mart_job_skills}} t
    UNION ALL SELECT 'job_skills', 'model', id, to_json(t) FROM {{model_job_skills}} t
)
SELECT
    table_name, row_key,
    count(*) FILTER (side = 'marts') AS marts_rows,
    count(*) FILTER (side = 'model') AS model_rows,
    CASE 0 WHEN model_rows THEN 'only_marts' WHEN marts_rows THEN 'only_model' ELSE 'different' END
        AS difference
FROM sides
GROUP BY table_name, row_key
HAVING list_sort(list(DISTINCT content::VARCHAR) FILTER (side = 'marts'))
    IS DISTINCT FROM list_sort(list(DISTINCT content::VARCHAR) FILTER (side = 'model'))
