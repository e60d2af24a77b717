WITH offences(check_name, observed) AS (
    SELECT relationship || '_orphans', ifnull(sum(child_rows), 0)::BIGINT
    FROM (VALUES ('jobs.company_id'), ('jobs.location_id'), ('job_skills.job_id'), ('job_skills.skill_id'))
        AS declared(relationship)
    LEFT JOIN {{orphan_keys}} USING (relationship)
    GROUP BY relationship
    UNION ALL SELECT 'skills.skill_empty', count(*) - count(nullif(skill, '')) FROM skills
)
SELECT
    check_name, split_part(check_name, '.', 1) AS table_name, observed, if(observed = 0, 'PASS', 'FAIL') AS status
FROM offences
UNION ALL
SELECT table_name || '.min_rows', table_name, row_count, if(row_count >= 1, 'PASS', 'FAIL')
FROM {{check_primary_keys}}
