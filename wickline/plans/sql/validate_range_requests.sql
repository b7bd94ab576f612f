WITH days AS (SELECT trade_date, count(*) AS row_count FROM {{price_rows}} GROUP BY trade_date),
covered AS (
    SELECT request_id, panel, CAST(end_date - start_date AS INTEGER) AS span_days, coalesce(sum(row_count), 0) AS found
    FROM (SELECT DISTINCT * FROM view_requests WHERE panel IN ('gainers', 'sectors'))
    LEFT JOIN days ON trade_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT
    request_id, panel, span_days,
    CASE
        WHEN span_days IS NULL THEN 'incomplete'
        WHEN panel = 'gainers' AND span_days > 31 THEN 'too_long'
        WHEN found = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    CASE WHEN status IN ('ok', 'empty') THEN CAST(found AS BIGINT) END AS price_rows
FROM covered
