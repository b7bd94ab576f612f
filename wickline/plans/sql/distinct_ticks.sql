-- Every tick once, with its trade date as `real_date` if that is one, and with non-finite prices as null.
SELECT DISTINCT
    tick_id, msg_ts, ticker, trade_date, volume,
    CASE WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trade_date AS DATE) END AS real_date,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price
FROM live_ticks
