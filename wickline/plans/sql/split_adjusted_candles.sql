WITH bars AS (
    SELECT *, adj_close / close_price AS factor
    FROM {{price_rows}}
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0 AND adj_close > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date)
), splits AS (
    SELECT * FROM {{adjustment_events}} WHERE kind IN ('split', 'reverse_split')
)
SELECT
    ticker, trade_date,
    CASE WHEN open_price > 0 THEN open_price * factor END AS open_price,
    CASE WHEN high_price > 0 THEN high_price * factor END AS high_price,
    CASE WHEN low_price > 0 THEN low_price * factor END AS low_price,
    adj_close AS close_price, coalesce(ratio, 1) AS later_splits, volume * later_splits AS adjusted_volume
FROM (
    SELECT *, (SELECT product(factor_ratio) FROM splits WHERE ticker = b.ticker AND trade_date > b.trade_date) AS ratio
    FROM bars AS b
)
