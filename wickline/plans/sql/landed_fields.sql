-- Every landed line with the tick that it holds.
WITH texts AS (
    SELECT *, line_text AS body, coalesce(regexp_matches(line_text, '\S'), false) AS has_text FROM landed_lines
)
SELECT * FROM {{tick_fields}}
