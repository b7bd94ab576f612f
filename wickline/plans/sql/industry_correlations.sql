-- Every ordered pair of tickers in one industry whose returns have a correlation over 60 or more common days.
WITH returns AS (
    SELECT ticker, trade_date, daily_return, arg_max(industry, trade_date) OVER (PARTITION BY ticker) AS industry
    FROM {{adjusted_bars}}
    QUALIFY daily_return IS NOT NULL
)
SELECT a.ticker, a.industry, b.ticker AS peer, count(*) AS day_count, corr(a.daily_return, b.daily_return) AS correlation
FROM returns AS a
JOIN returns AS b ON a.industry = b.industry AND a.trade_date = b.trade_date AND a.ticker <> b.ticker
GROUP BY ALL
HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
