SELECT
    ticker, date_trunc('minute', msg_ts) - to_minutes(minutes_back) AS window_start, count(*) AS tick_count,
    avg(close_price) AS mean_price, stddev_samp(close_price) AS price_stddev,
    (max(close_price) - min(close_price)) / min(close_price) * 100 AS range_pct
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM {{distinct_ticks}})
WHERE ticker IS NOT NULL AND close_price > 0
GROUP BY ALL
HAVING count(*) >= 2
