WITH RECURSIVE
    links AS (SELECT DISTINCT job_id, skill FROM {{valid_links}}),
    common AS (FROM links QUALIFY count(*) OVER (PARTITION BY skill) >= 5),
    subsets(job_id, names) AS (
        SELECT job_id, [skill] FROM common
        UNION ALL
        SELECT job_id, list_append(names, skill) FROM subsets JOIN common USING (job_id)
        WHERE skill > names[-1] AND len(names) < 4
    )
SELECT
    names[1] AS skill_1, names[2] AS skill_2, names[3] AS skill_3, names[4] AS skill_4,
    count(*) AS postings, count(*) / linked_jobs AS support
FROM subsets, (SELECT count(DISTINCT job_id) AS linked_jobs FROM links)
WHERE len(names) > 1
GROUP BY names, linked_jobs
HAVING postings >= 5 AND postings * 200 >= linked_jobs
