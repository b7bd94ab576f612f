SELECT
    ticker, CAST(year(trade_date) AS INTEGER) AS trade_year, count(*) AS bar_count,
    regr_slope(ln(adj_close), dayofyear(trade_date) - 1) AS daily_slope,
    exp(regr_intercept(ln(adj_close), dayofyear(trade_date) - 1)) AS start_level,
    CASE WHEN min(adj_close) < max(adj_close) THEN regr_r2(ln(adj_close), dayofyear(trade_date) - 1) END AS r_squared
FROM {{adjusted_bars}}
GROUP BY ALL
HAVING count(*) >= 20
