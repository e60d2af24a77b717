-- Stored jobs with the names of their company and place, and their flags as one number.
SELECT
    *,
    4 * (job_work_from_home IS TRUE)::INTEGER
        + 2 * (job_no_degree_mention IS TRUE)::INTEGER
        + (job_health_insurance IS TRUE)::INTEGER AS flags_key
FROM jobs
LEFT JOIN companies USING (company_id)
LEFT JOIN {{places_by_id}} USING (location_id)
