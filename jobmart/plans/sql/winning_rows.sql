-- The first staged row of each posting key.
SELECT * FROM {{keyed_rows}} QUALIFY src_ord = min(src_ord) OVER (PARTITION BY job_id)
