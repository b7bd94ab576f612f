-- The last row with a usable adjusted close of every ticker and day, and its return.
SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
FROM (
    SELECT * FROM {{price_rows}}
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND adj_close > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date)
)
