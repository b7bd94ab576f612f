WITH compared AS (
    SELECT
        ticker, trade_date, close_price,
        count(*) OVER look_back AS bars,
        max({'level': close_price, 'day': trade_date}) OVER look_back AS top,
        max({'level': -close_price, 'day': trade_date}) OVER look_back AS bottom
    FROM {{close_bars}}
    WINDOW look_back AS (
        PARTITION BY ticker ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT ticker, trade_date, 'high' AS kind, close_price, top.level AS previous_extreme, top.day AS previous_date
FROM compared WHERE bars >= 60 AND close_price > top.level
UNION ALL
SELECT ticker, trade_date, 'low', close_price, -bottom.level, bottom.day
FROM compared WHERE bars >= 60 AND close_price < -bottom.level
