WITH counts AS (
    SELECT date_trunc('minute', msg_ts) AS minute_start, ticker, count(DISTINCT tick_id) AS tick_count
    FROM live_ticks WHERE ticker IS NOT NULL GROUP BY ALL
)
SELECT
    minute_start,
    CAST(row_number() OVER (PARTITION BY minute_start ORDER BY tick_count DESC, ticker) AS INTEGER) AS place,
    ticker, tick_count, tick_count / 60 AS ticks_per_second
FROM counts
QUALIFY place <= 10
