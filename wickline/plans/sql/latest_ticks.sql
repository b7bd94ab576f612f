-- The last tick of every ticker and real trade date.
SELECT * EXCLUDE (trade_date, real_date), real_date AS trade_date
FROM {{distinct_ticks}}
WHERE ticker IS NOT NULL AND real_date IS NOT NULL
QUALIFY tick_id = max(tick_id) OVER (PARTITION BY ticker, real_date)
