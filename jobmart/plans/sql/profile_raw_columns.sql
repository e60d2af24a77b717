WITH classed AS (
    SELECT *, CASE
        WHEN cell IS NULL THEN 'null'
        WHEN cell IN {{missing_markers}} THEN 'marker'
        WHEN trim(cell, {{white_space}}) = '' THEN 'blank'
        ELSE 'value'
    END AS kind
    FROM {{raw_cells}}
)
SELECT
    column_name,
    count(kind) AS row_count,
    count(*) FILTER (kind = 'null') AS null_cells,
    count(*) FILTER (kind = 'marker') AS marker_cells,
    count(*) FILTER (kind = 'blank') AS blank_cells,
    count(*) FILTER (kind = 'value') AS value_cells,
    count(DISTINCT cell) FILTER (kind = 'value') AS distinct_values,
    (max(length(cell)) FILTER (kind = 'value'))::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE raw_postings) WHERE column_name <> 'src_ord')
LEFT JOIN classed USING (column_name)
GROUP BY column_name
