SELECT
    sector, trade_date, count(*) AS ticker_count, avg(daily_return) AS mean_return,
    100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM {{adjusted_bars}}
WHERE sector IS NOT NULL AND daily_return IS NOT NULL
GROUP BY sector, trade_date
