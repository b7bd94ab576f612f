SELECT
    file_name, max(written_ts) AS file_ts,
    count(*) FILTER (regexp_matches(line_text, '\S')) AS line_count,
    count(version_count) AS current_lines,
    current_lines = 0 AND epoch_us(max(file_ts) OVER ()) - epoch_us(file_ts) > 60000000 AS purged
FROM landed_lines LEFT JOIN {{compact_landed_ticks}} USING (line_id)
GROUP BY file_name
