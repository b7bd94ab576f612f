SELECT tick_id, msg_ts, ticker, trade_date, open_price, high_price, low_price, close_price, volume
FROM {{distinct_ticks}}
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY tick_id = min(tick_id) OVER (
    PARTITION BY ticker, trade_date, open_price, high_price, low_price, close_price, volume
)
