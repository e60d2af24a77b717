WITH orphans(relationship, missing_key) AS (
    SELECT 'jobs.company_id', company_id FROM jobs ANTI JOIN companies USING (company_id)
    UNION ALL SELECT 'jobs.location_id', location_id FROM jobs ANTI JOIN locations USING (location_id)
    UNION ALL SELECT 'job_skills.job_id', job_id FROM job_skills ANTI JOIN jobs USING (job_id)
    UNION ALL SELECT 'job_skills.skill_id', skill_id FROM job_skills ANTI JOIN skills USING (skill_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
