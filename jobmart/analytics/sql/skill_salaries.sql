SELECT
    skills.skill, count(id) AS postings, count(salary_year_avg) AS salaried,
    avg(salary_year_avg) AS avg_salary, median(salary_year_avg::DOUBLE) AS median_salary
FROM skills LEFT JOIN {{valid_links}} USING (skill_id)
GROUP BY skill_id, skills.skill
