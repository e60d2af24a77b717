WITH packed AS (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (src_ord)))) AS content FROM {{keyed_rows}})
SELECT
    loser.src_ord, job_id, winner.src_ord AS winner_src_ord,
    CASE
        WHEN loser.job_title IS DISTINCT FROM winner.job_title THEN 'collision'
        WHEN loser.company_name IS DISTINCT FROM winner.company_name THEN 'collision'
        WHEN loser.content = winner.content THEN 'exact'
        ELSE 'changed'
    END AS kind,
    len(loser.skills) - len(list_intersect(loser.skills, winner.skills)) AS lost_skills
FROM packed AS loser
JOIN (FROM packed SEMI JOIN {{winning_rows}} USING (src_ord)) AS winner USING (job_id)
WHERE loser.src_ord <> winner.src_ord
