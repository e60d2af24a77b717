SELECT DISTINCT md5(skill) AS skill_id, skill
FROM (SELECT unnest(skills) AS skill FROM {{winning_rows}})
