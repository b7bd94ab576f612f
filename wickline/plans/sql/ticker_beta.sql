WITH returns AS (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM {{adjusted_bars}}
    WHERE daily_return IS NOT NULL
)
SELECT
    ticker, count(*) AS return_count,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) ** 2 END AS r_squared
FROM returns
GROUP BY ticker
HAVING count(*) >= 60
