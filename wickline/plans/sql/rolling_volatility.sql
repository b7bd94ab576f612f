SELECT
    ticker, trade_date, daily_return,
    stddev_samp(daily_return) OVER (days ROWS 19 PRECEDING) * sqrt(252) AS volatility
FROM {{adjusted_bars}}
WHERE daily_return IS NOT NULL
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY row_number() OVER days >= 20
