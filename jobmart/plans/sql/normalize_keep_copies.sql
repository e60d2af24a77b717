SELECT
    job_id, count(*) AS copies, count(DISTINCT job_location) AS location_count,
    list_sort(list_distinct(flatten(list(skills)))) AS skills
FROM {{keyed_rows}}
GROUP BY job_id
