WITH marked AS (
    SELECT
        ticker, msg_ts,
        epoch_us(msg_ts) - epoch_us(lag(msg_ts) OVER (PARTITION BY ticker ORDER BY msg_ts)) > 60000000 AS after_silence
    FROM {{distinct_ticks}}
    WHERE ticker IS NOT NULL
),
counted AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY ticker ORDER BY msg_ts) AS silences FROM marked
)
SELECT ticker, min(msg_ts) AS session_start, max(msg_ts) AS last_tick_ts, count(*) AS tick_count
FROM counted
GROUP BY ticker, silences
