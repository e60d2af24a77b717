SELECT
    src_ord,
    (SELECT min(company_id) FROM companies WHERE company_name = staged.company_name) AS company_id,
    (SELECT min(location_id) FROM locations WHERE location_string = job_location) AS location_id,
    (SELECT count(*) FROM locations WHERE location_string = job_location) AS location_matches
FROM staging_jobs AS staged
