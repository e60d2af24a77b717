SELECT category, count(DISTINCT job_id) AS postings, count(DISTINCT skill) AS distinct_skills
FROM {{grouped_skills}} JOIN {{winning_rows}} USING (src_ord)
GROUP BY category
