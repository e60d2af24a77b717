WITH delivered AS {{model_jobs}}
SELECT *, 'kept' AS outcome FROM jobs ANTI JOIN delivered USING (job_id)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN jobs USING (job_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM jobs)
UNION ALL SELECT *, 'updated' FROM (FROM delivered EXCEPT FROM jobs) SEMI JOIN jobs USING (job_id)
