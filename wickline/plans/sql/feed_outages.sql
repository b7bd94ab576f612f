SELECT
    lag(msg_ts) OVER (ORDER BY msg_ts) AS outage_start, msg_ts AS outage_end,
    (epoch_us(outage_end) - epoch_us(outage_start)) // 1000 AS silent_ms
FROM (SELECT DISTINCT msg_ts FROM live_ticks)
QUALIFY epoch_us(outage_end) - epoch_us(outage_start) > 3000000
