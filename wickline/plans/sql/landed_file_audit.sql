SELECT
    file_name,
    count(*) FILTER (has_text) AS line_count,
    count(*) FILTER (has_text AND NOT is_object) AS bad_lines,
    count(*) FILTER (has_date) AS dated_lines,
    CASE
        WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
        WHEN line_count = 0 THEN 'empty'
        WHEN bad_lines > 0 THEN 'corrupt'
        WHEN dated_lines = 0 THEN 'no_date'
        ELSE 'accepted'
    END AS status,
    CASE WHEN status = 'corrupt' THEN dated_lines ELSE 0 END AS lost_lines
FROM {{landed_fields}}
GROUP BY file_name
