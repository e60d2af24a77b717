SELECT * EXCLUDE (src_ord, skills) REPLACE (
    job_work_from_home IS TRUE AS job_work_from_home,
    job_no_degree_mention IS TRUE AS job_no_degree_mention,
    job_health_insurance IS TRUE AS job_health_insurance
)
FROM {{winning_rows}}
