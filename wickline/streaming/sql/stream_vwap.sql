WITH counting AS (
    SELECT ticker, real_date AS trade_date, volume, arg_max(close_price, tick_id) AS price
    FROM {{distinct_ticks}}
    WHERE ticker IS NOT NULL AND real_date IS NOT NULL AND volume > 0 AND close_price > 0
        AND close_price BETWEEN low_price AND high_price
    GROUP BY ticker, real_date, volume
), trades AS (
    SELECT *, volume - lag(volume, 1, 0) OVER (PARTITION BY ticker, trade_date ORDER BY volume) AS shares FROM counting
)
SELECT
    ticker, trade_date, count(*) AS trade_count, max(volume) AS traded_volume, sum(shares * price) AS turnover,
    turnover / traded_volume AS vwap
FROM trades
GROUP BY ticker, trade_date
