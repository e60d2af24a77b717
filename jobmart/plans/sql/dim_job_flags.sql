SELECT
    flags_key::INTEGER AS flags_key, flags_key >= 4 AS is_remote, flags_key % 4 >= 2 AS no_degree_mention,
    flags_key % 2 = 1 AS health_insurance, count(job_id) AS postings
FROM range(8) AS combinations(flags_key)
LEFT JOIN {{named_jobs}} USING (flags_key)
GROUP BY ALL
