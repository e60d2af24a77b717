WITH wanted AS {{model_job_skills}}
SELECT *, 'inserted' AS outcome FROM wanted ANTI JOIN job_skills USING (id)
UNION ALL
SELECT *, 'deleted' FROM job_skills SEMI JOIN {{winning_rows}} USING (job_id) ANTI JOIN wanted USING (id)
