WITH quotes AS (
    SELECT
        ticker, tick_id, msg_ts, trade_date, close_price,
        (close_price - open_price) / nullif(open_price, 0) * 100 AS pct_change
    FROM {{distinct_ticks}}
    WHERE ticker IS NOT NULL AND close_price > 0
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY ticker)
)
SELECT
    *,
    row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker) AS place,
    epoch_us(max(msg_ts) OVER ()) - epoch_us(msg_ts) > 60000000 AS is_stale
FROM quotes
