SELECT
    ticker, trade_date, sector, close_price, volume,
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN count(row_id) OVER (PARTITION BY ticker, trade_date) > 0 THEN 'replaced'
        ELSE 'inserted'
    END AS outcome,
    line_id
FROM (FROM {{latest_price_rows}} UNION ALL BY NAME FROM {{price_records}} WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY delivered_ts DESC NULLS LAST, line_id DESC) = 1
