WITH live AS (FROM {{message_fields}} WHERE ticker IS NOT NULL)
SELECT
    ticker, trade_date, msg_id, open_price, high_price, low_price, close_price, volume,
    (SELECT count(*) FROM live WHERE live.ticker = versions.ticker) AS ticker_live_rows
FROM (FROM live UNION ALL BY NAME FROM {{latest_price_rows}} WHERE trade_date < DATE '2024-01-01') AS versions
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY msg_id DESC NULLS LAST) = 1
