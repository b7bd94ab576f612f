-- The last row with a usable close of every ticker and day.
SELECT * FROM {{price_rows}}
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date)
