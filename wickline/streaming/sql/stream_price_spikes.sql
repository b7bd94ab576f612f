SELECT
    tick_id, ticker, msg_ts, lag(tick_id) OVER ticks AS prev_tick_id, lag(close_price) OVER ticks AS prev_close,
    close_price, (close_price - prev_close) / prev_close * 100 AS pct_change,
    CASE WHEN pct_change > 0 THEN 'spike' ELSE 'crash' END AS kind
FROM {{distinct_ticks}}
WHERE ticker IS NOT NULL AND real_date IS NOT NULL AND close_price > 0
WINDOW ticks AS (PARTITION BY ticker ORDER BY tick_id)
QUALIFY abs(pct_change) >= 10 AND real_date >= lag(real_date) OVER ticks
