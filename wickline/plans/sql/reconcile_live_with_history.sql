WITH compared AS (
    SELECT
        ticker, trade_date, tick_id, row_id, live.close_price AS live_close, history.close_price AS history_close,
        concat_ws(
            ',',
            CASE WHEN live.open_price IS DISTINCT FROM history.open_price THEN 'open' END,
            CASE WHEN live.high_price IS DISTINCT FROM history.high_price THEN 'high' END,
            CASE WHEN live.low_price IS DISTINCT FROM history.low_price THEN 'low' END,
            CASE WHEN live.close_price IS DISTINCT FROM history.close_price THEN 'close' END,
            CASE WHEN live.volume IS DISTINCT FROM history.volume THEN 'volume' END
        ) AS fields
    FROM {{latest_ticks}} AS live FULL JOIN {{latest_price_rows}} AS history USING (ticker, trade_date)
)
SELECT
    ticker, trade_date,
    CASE WHEN row_id IS NULL THEN 'live_only' WHEN tick_id IS NULL THEN 'history_only' ELSE 'differs' END AS status,
    CASE WHEN status = 'differs' THEN fields END AS differing_fields,
    live_close, history_close
FROM compared
WHERE year(trade_date) BETWEEN 2024 AND 2026 AND (row_id IS NULL OR tick_id IS NULL OR fields <> '')
