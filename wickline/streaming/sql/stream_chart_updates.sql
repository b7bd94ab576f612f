SELECT
    request_id, charts.ticker, count(tick_id) AS update_count,
    last(tick_id ORDER BY msg_ts, tick_id) AS last_tick_id, last(close_price ORDER BY msg_ts, tick_id) AS last_close
FROM (SELECT DISTINCT * FROM view_requests WHERE panel = 'chart' AND ticker IS NOT NULL) AS charts
LEFT JOIN (FROM {{distinct_ticks}} WHERE close_price IS NOT NULL) AS ticks
    ON ticks.ticker = charts.ticker AND msg_ts > requested_ts AND epoch_us(msg_ts) <= epoch_us(requested_ts) + 3000000
GROUP BY ALL
