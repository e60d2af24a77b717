WITH
    spellings AS (
        SELECT
            *, lower(trim(skill, blanks)) AS folded,
            (SELECT count(*) FROM job_skills WHERE skill_id = skills.skill_id) AS links
        FROM skills, {{white_space}} AS characters(blanks)
        WHERE folded <> ''
    ),
    merged AS (
        SELECT folded, first(skill ORDER BY links DESC, skill) AS canonical_skill, count(DISTINCT job_id) AS postings
        FROM spellings LEFT JOIN job_skills USING (skill_id)
        GROUP BY folded
    )
SELECT skill_id, skill, canonical_skill, postings FROM spellings JOIN merged USING (folded)
