WITH points AS (
    SELECT * FROM (
        FROM {{latest_ticks}}
        UNION ALL BY NAME
        FROM {{latest_price_rows}} WHERE trade_date < DATE '2024-01-01'
    )
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY tick_id NULLS LAST) = 1
),
series AS (
    SELECT
        ticker, list(trade_date ORDER BY trade_date) AS trade_dates,
        list(open_price ORDER BY trade_date) AS opens, list(high_price ORDER BY trade_date) AS highs,
        list(low_price ORDER BY trade_date) AS lows, list(close_price ORDER BY trade_date) AS closes
    FROM points
    GROUP BY ticker
)
SELECT
    ticker, chart_type,
    CAST(coalesce(len(trade_dates), 0) AS INTEGER) AS point_count,
    coalesce(trade_dates, []) AS trade_dates,
    CASE WHEN chart_type = 'candlestick' THEN coalesce(opens, []) END AS opens,
    CASE WHEN chart_type = 'candlestick' THEN coalesce(highs, []) END AS highs,
    CASE WHEN chart_type = 'candlestick' THEN coalesce(lows, []) END AS lows,
    coalesce(closes, []) AS closes
FROM (
    SELECT DISTINCT ticker, chart_type FROM view_requests
    WHERE panel = 'chart' AND ticker IS NOT NULL AND chart_type IN ('candlestick', 'line')
)
LEFT JOIN series USING (ticker)
