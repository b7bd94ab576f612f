WITH marked AS (
    SELECT *, real_date < lag(real_date) OVER (PARTITION BY ticker ORDER BY msg_ts, tick_id) AS starts_over
    FROM {{distinct_ticks}}
    WHERE ticker IS NOT NULL AND real_date >= DATE '2024-01-01'
),
counted AS (
    SELECT *, 1 + count(*) FILTER (starts_over) OVER (PARTITION BY ticker ORDER BY msg_ts, tick_id) AS pass
    FROM marked
)
SELECT
    ticker, CAST(pass AS INTEGER) AS pass_no, min(msg_ts) AS start_ts, max(msg_ts) AS end_ts,
    min(real_date) AS first_date, max(real_date) AS last_date,
    count(DISTINCT real_date) AS day_count, count(*) AS tick_count
FROM counted
GROUP BY ALL
