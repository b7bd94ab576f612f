WITH means AS (
    SELECT
        ticker, trade_date,
        avg(close_price) OVER (days ROWS 19 PRECEDING) AS fast_mean,
        avg(close_price) OVER (days ROWS 49 PRECEDING) AS slow_mean,
        CASE WHEN fast_mean - slow_mean > 1e-7 THEN 'up' ELSE 'down' END AS direction
    FROM {{close_bars}}
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY row_number() OVER days >= 50
)
SELECT * FROM means QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)
