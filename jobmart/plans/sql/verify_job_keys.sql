WITH expected AS (
    SELECT job_id, md5(
        ifnull(job_title, '')
        || '||' || if(ifnull(company_id, md5('')) = md5(''), '', company_name)
        || '||' || ifnull(job_posted_date::VARCHAR, '')
    ) AS expected_job_id
    FROM jobs LEFT JOIN companies USING (company_id)
)
SELECT job_id, if(expected_job_id IS NULL, 'unknown_company', 'mismatch') AS problem, expected_job_id
FROM expected
WHERE job_id IS DISTINCT FROM expected_job_id
