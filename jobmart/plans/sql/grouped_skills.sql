-- The cleaned text items of each staged category dictionary, in which a repeated key keeps its last value.
WITH
    objects AS (
        SELECT src_ord, if(json_valid(job_type_skills), job_type_skills, NULL)::JSON AS document
        FROM staging_jobs
    ),
    entries AS (
        SELECT src_ord, entry.key AS category, arg_max_null(entry.value, entry.id) AS content
        FROM objects, json_each(document) AS entry
        WHERE json_type(document) = 'OBJECT'
        GROUP BY ALL
    )
SELECT src_ord, category, trim(item ->> '$', blanks) AS skill
FROM (SELECT src_ord, category, unnest(json_extract(content, '$[*]')) AS item FROM entries),
    {{white_space}} AS characters(blanks)
WHERE json_type(item) = 'VARCHAR' AND skill <> ''
