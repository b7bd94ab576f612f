SELECT
    ticker, date_trunc('minute', msg_ts) AS minute_start,
    first(close_price ORDER BY msg_ts, tick_id) AS first_price, max(close_price) AS max_price,
    min(close_price) AS min_price, last(close_price ORDER BY msg_ts, tick_id) AS last_price, count(*) AS tick_count
FROM {{distinct_ticks}}
WHERE ticker IS NOT NULL AND close_price > 0
GROUP BY ALL
