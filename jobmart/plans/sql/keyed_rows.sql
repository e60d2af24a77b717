-- Staged rows with their posting key and their sorted, distinct, cleaned skills.
SELECT
    md5(concat(job_title, '||', company_name, '||', job_posted_date::VARCHAR)) AS job_id,
    staging_jobs.*,
    coalesce(list_sort(list_distinct([nullif(trim(item, blanks), '') FOR item IN job_skills])), []) AS skills
FROM staging_jobs, {{white_space}} AS characters(blanks)
