WITH favourites AS (
    SELECT company_id, first(skill ORDER BY links DESC, skill) AS top_skill
    FROM (SELECT company_id, skill, count(*) AS links FROM {{valid_links}} GROUP BY ALL)
    GROUP BY company_id
)
SELECT
    company_id, company_name, count(job_id) AS postings, count(*) FILTER (job_work_from_home) AS remote_postings,
    count(DISTINCT location_id) AS location_count,
    min(job_posted_date) AS first_posted, max(job_posted_date) AS last_posted,
    avg(salary_year_avg) AS avg_salary, top_skill
FROM companies LEFT JOIN jobs USING (company_id) LEFT JOIN favourites USING (company_id)
GROUP BY ALL
