SELECT
    ticker, trade_date, lag(trade_date) OVER days AS prev_date, lag(close_price) OVER days AS prev_close, close_price,
    (close_price - prev_close) / prev_close * 100 AS pct_change,
    CASE WHEN pct_change > 0 THEN 'spike' ELSE 'crash' END AS kind
FROM {{close_bars}}
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY abs(pct_change) >= 10
