WITH bars AS (
    SELECT ticker, trade_date, adj_close / close_price AS factor
    FROM {{price_rows}}
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0 AND adj_close > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date)
)
SELECT
    ticker, trade_date, lag(trade_date) OVER days AS prev_date, factor / lag(factor) OVER days AS factor_ratio,
    CASE
        WHEN factor_ratio > 1.2 THEN 'split'
        WHEN factor_ratio < 0.8 THEN 'reverse_split'
        WHEN factor_ratio > 1 THEN 'dividend'
        ELSE 'other'
    END AS kind
FROM bars
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY factor_ratio > 1.002 OR factor_ratio < 0.998
