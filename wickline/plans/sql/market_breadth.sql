WITH moves AS (
    SELECT trade_date, volume, close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS change
    FROM {{close_bars}}
)
SELECT
    trade_date,
    count(*) FILTER (change > 0) AS advancers,
    count(*) FILTER (change < 0) AS decliners,
    count(*) FILTER (change = 0) AS unchanged,
    CAST(coalesce(sum(volume) FILTER (change > 0), 0) AS BIGINT) AS up_volume,
    CAST(coalesce(sum(volume) FILTER (change < 0), 0) AS BIGINT) AS down_volume,
    CAST(sum(advancers - decliners) OVER (ORDER BY trade_date) AS BIGINT) AS advance_decline_line
FROM moves
WHERE change IS NOT NULL
GROUP BY trade_date
