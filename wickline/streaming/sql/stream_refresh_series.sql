SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, tick_id
FROM (FROM {{latest_ticks}} UNION ALL BY NAME FROM {{latest_price_rows}} WHERE trade_date < DATE '2024-01-01')
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY tick_id NULLS LAST) = 1
