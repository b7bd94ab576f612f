WITH candles AS (
    SELECT ticker, trade_date, open_price AS o, high_price AS h, low_price AS l, close_price AS c
    FROM {{price_rows}}
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND low_price > 0
        AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date)
),
shapes AS (
    SELECT *, abs(c - o) AS body, lag(o) OVER days AS prev_o, lag(c) OVER days AS prev_c
    FROM candles
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date, 'doji' AS pattern FROM shapes WHERE h > l + 1e-9 AND body <= (h - l) / 10 + 1e-9
UNION ALL
SELECT ticker, trade_date, 'hammer' FROM shapes
WHERE body > 1e-9 AND least(o, c) - l >= 2 * body - 1e-9 AND h - greatest(o, c) <= body + 1e-9
UNION ALL
SELECT ticker, trade_date, 'bullish_engulfing' FROM shapes
WHERE prev_c < prev_o - 1e-9 AND o < prev_c - 1e-9 AND c > prev_o + 1e-9
UNION ALL
SELECT ticker, trade_date, 'bearish_engulfing' FROM shapes
WHERE prev_c > prev_o + 1e-9 AND o > prev_c + 1e-9 AND c < prev_o - 1e-9
