SELECT
    src_ord, column_name,
    CASE
        WHEN word IN ('true', 't', 'yes', '1') THEN true
        WHEN word IN ('false', 'f', 'no', '0') THEN false
    END AS tristate,
    (lower(cell) IN ('true', 't', 'yes', '1')) IS TRUE AS default_false,
    lower(cell) IN ('true', 't', 'yes', '1') AS keep_null
FROM (SELECT *, lower(trim(cell, {{white_space}})) AS word FROM {{raw_cells}})
WHERE column_name IN ('job_work_from_home', 'job_no_degree_mention', 'job_health_insurance')
