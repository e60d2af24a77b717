WITH
    postings AS (
        SELECT true AS is_delivered, * FROM {{stg_jobs}} UNION ALL BY NAME SELECT false AS is_delivered, * FROM jobs
    ),
    counts AS (
        SELECT
            column_name, value,
            count(*) FILTER (NOT is_delivered) AS stored_postings,
            count(*) FILTER (is_delivered) AS delivered_postings
        FROM postings UNPIVOT INCLUDE NULLS (
            value FOR column_name IN (job_title_short, job_via, job_schedule_type, search_location, salary_rate)
        )
        GROUP BY ALL
    ),
    changes AS (
        SELECT
            *,
            delivered_postings / (SELECT greatest(count(*), 1) FROM postings WHERE is_delivered)
                - stored_postings / (SELECT nullif(count(*), 0) FROM jobs) AS share_change
        FROM counts
    )
SELECT *, CASE
    WHEN share_change IS NULL THEN 'INFO' WHEN abs(share_change) > 0.1 + 1e-11 THEN 'FAIL' ELSE 'PASS'
END AS status
FROM changes
