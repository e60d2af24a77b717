WITH
    listed AS (SELECT src_ord, unnest(skills) AS skill FROM {{keyed_rows}}),
    grouped AS (SELECT src_ord, skill FROM {{grouped_skills}})
SELECT *, 'list' AS found_in FROM (FROM listed EXCEPT FROM grouped)
UNION ALL SELECT *, 'groups' FROM (FROM grouped EXCEPT FROM listed)
