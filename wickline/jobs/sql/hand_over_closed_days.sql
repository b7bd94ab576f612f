WITH closing AS (
    SELECT * EXCLUDE (trade_date, real_date), real_date AS trade_date
    FROM {{distinct_ticks}}
    WHERE ticker IS NOT NULL AND real_date IS NOT NULL
    QUALIFY lead(real_date) OVER (PARTITION BY ticker ORDER BY tick_id) > real_date
), closed AS (
    FROM closing QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY volume DESC, tick_id DESC) = 1
)
SELECT
    (SELECT coalesce(max(row_id), 0) FROM daily_prices) + row_number() OVER (ORDER BY trade_date, ticker) AS row_id,
    to_timestamp(epoch(trade_date)) AS trade_ts, ticker, company_name, sector, industry,
    open_price, high_price, low_price, close_price, close_price AS adj_close, volume
FROM closed
ANTI JOIN {{price_rows}} USING (ticker, trade_date)
LEFT JOIN {{ticker_directory}} USING (ticker)
WHERE trim(ticker, ' ') <> '' AND volume >= 0 AND low_price > 0
    AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
