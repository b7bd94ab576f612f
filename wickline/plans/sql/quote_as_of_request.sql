WITH instants AS (
    SELECT * FROM {{distinct_ticks}} WHERE close_price IS NOT NULL
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY ticker, msg_ts)
),
history AS (
    SELECT ticker, last(close_price ORDER BY trade_date, row_id) AS last_close
    FROM {{price_rows}}
    WHERE close_price IS NOT NULL AND trade_date < DATE '2024-01-01'
    GROUP BY ticker
)
SELECT
    request_id, charts.ticker,
    CASE WHEN tick_id IS NOT NULL THEN 'live' WHEN last_close IS NOT NULL THEN 'history' ELSE 'none' END AS origin,
    coalesce(close_price, last_close) AS close_price,
    tick_id,
    (epoch_us(requested_ts) - epoch_us(msg_ts)) // 1000 AS age_ms
FROM (SELECT DISTINCT * FROM view_requests WHERE panel = 'chart') AS charts
ASOF LEFT JOIN instants ON instants.ticker = charts.ticker AND msg_ts <= requested_ts
LEFT JOIN history ON history.ticker = charts.ticker
