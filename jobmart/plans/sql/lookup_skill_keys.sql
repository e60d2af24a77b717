SELECT src_ord, skill, count(*) AS mentions, skill_id
FROM (
    SELECT src_ord, trim(item, {{white_space}}) AS skill
    FROM (SELECT src_ord, unnest(job_skills) AS item FROM staging_jobs)
)
LEFT JOIN skills USING (skill)
WHERE skill <> ''
GROUP BY ALL
