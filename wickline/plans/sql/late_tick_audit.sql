WITH delays AS (
    SELECT *, (epoch_us(max(msg_ts) OVER (ORDER BY tick_id)) - epoch_us(msg_ts)) // 1000 AS delay
    FROM (SELECT tick_id, msg_ts, count(*) AS deliveries FROM live_ticks GROUP BY ALL)
)
SELECT
    date_trunc('minute', msg_ts) AS minute_start, count(*) AS tick_count,
    count(*) FILTER (delay > 0) AS late_ticks, count(*) FILTER (delay > 60000) AS very_late_ticks,
    max(delay) AS max_delay_ms, CAST(sum(deliveries) - count(*) AS BIGINT) AS redelivered_rows
FROM delays
GROUP BY ALL
