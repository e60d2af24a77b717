WITH
    links AS (SELECT DISTINCT job_id, lower(skill) AS name FROM {{valid_links}}),
    wanted AS (SELECT name FROM links GROUP BY name ORDER BY count(*) DESC, name LIMIT 2)
SELECT job_id, job_title, company_name, salary_year_avg
FROM {{named_jobs}}
WHERE job_id IN (
    SELECT job_id FROM links JOIN wanted USING (name)
    GROUP BY job_id
    HAVING count(*) = (SELECT count(*) FROM wanted)
)
