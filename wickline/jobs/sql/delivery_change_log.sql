WITH versions AS (
    SELECT
        *,
        [nullif(company_name, ''), nullif(sector, ''), nullif(industry, '')]
            || [(price + 0)::VARCHAR FOR price IN [open_price, high_price, low_price, close_price, adj_close]]
            || [volume::VARCHAR] AS fields
    FROM (FROM {{latest_price_rows}} UNION ALL BY NAME FROM {{price_records}} WHERE reason IS NULL)
), steps AS (
    SELECT *, lag(fields) OVER in_order AS old_fields, lag(close_price) OVER in_order AS old_close
    FROM versions
    WINDOW in_order AS (PARTITION BY ticker, trade_date ORDER BY delivered_ts NULLS FIRST, line_id)
)
SELECT
    line_id, file_name, ticker, trade_date, CASE WHEN old_fields IS NULL THEN 'added' ELSE 'restated' END AS kind,
    list_filter(
        ['Company_Name', 'Sector', 'Industry', 'Open', 'High', 'Low', 'Close', 'Adj_Close', 'Volume'],
        lambda name, place: old_fields IS NOT NULL AND old_fields[place] IS DISTINCT FROM fields[place]
    ) AS changed_fields,
    old_close, close_price AS new_close
FROM steps JOIN price_lines USING (line_id)
WHERE old_fields IS DISTINCT FROM fields
