WITH positions AS (
    SELECT
        ticker, trade_date, daily_return,
        avg(adj_close) OVER (days ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
            - avg(adj_close) OVER (days ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) > 1e-7 AS is_held
    FROM {{adjusted_bars}}
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY row_number() OVER days > 50
), trades AS (
    SELECT *, is_held <> lag(is_held, 1, false) OVER (PARTITION BY ticker ORDER BY trade_date) AS is_traded
    FROM positions
)
SELECT
    ticker, count(*) AS bar_count, count(*) FILTER (is_held) AS bars_held, count(*) FILTER (is_traded) AS trade_count,
    product(if(is_held, 1 + daily_return, 1) * if(is_traded, 0.999, 1)) - 1 AS strategy_return,
    product(1 + daily_return) - 1 AS holding_return
FROM trades
GROUP BY ticker
