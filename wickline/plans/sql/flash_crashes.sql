WITH compared AS (
    SELECT
        tick_id, ticker, msg_ts, close_price,
        max(close_price) OVER (neighbours RANGE BETWEEN 30000000 PRECEDING AND 1 PRECEDING) AS high_before,
        max(close_price) OVER (neighbours RANGE BETWEEN 1 FOLLOWING AND 30000000 FOLLOWING) AS high_after
    FROM {{distinct_ticks}}
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    WINDOW neighbours AS (PARTITION BY ticker, trade_date ORDER BY epoch_us(msg_ts))
)
SELECT *, (1 - close_price / high_before) * 100 AS drop_pct
FROM compared
WHERE close_price <= 0.9 * high_before AND close_price <= 0.9 * high_after
