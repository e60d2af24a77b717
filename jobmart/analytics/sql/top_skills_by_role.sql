SELECT
    job_title_short,
    (row_number() OVER (PARTITION BY job_title_short ORDER BY postings DESC, skill))::INTEGER AS skill_rank,
    skill, postings,
    postings / (SELECT count(*) FROM jobs WHERE job_title_short IS NOT DISTINCT FROM demand.job_title_short)
        AS share
FROM (SELECT job_title_short, skill, count(*) AS postings FROM {{valid_links}} GROUP BY ALL) AS demand
QUALIFY skill_rank <= 5
