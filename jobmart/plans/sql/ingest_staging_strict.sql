SELECT src_ord, column_name, cell AS cell_text
FROM (SELECT *, trim(cell, {{white_space}}) AS text FROM {{raw_cells}})
WHERE cell NOT IN {{missing_markers}} AND text <> '' AND NOT CASE
    WHEN column_name = 'job_posted_date' THEN
        regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
        AND ifnull(year(try_strptime(
            regexp_replace(replace(text, 'T', ' '), '\.\d+$', ''),
            ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']
        )), 0) > 0
    WHEN column_name IN ('salary_year_avg', 'salary_hour_avg') THEN
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND try_cast(text AS DECIMAL(18, 4)) IS NOT NULL
    ELSE true
END
