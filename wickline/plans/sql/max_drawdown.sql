WITH bars AS (
    SELECT ticker, trade_date, adj_close, max(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
    FROM {{adjusted_bars}}
),
troughs AS (
    SELECT ticker, trade_date AS trough_date, peak AS level, (1 - adj_close / peak) * 100 AS fall
    FROM bars
    WHERE adj_close < peak
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY adj_close / peak, trade_date) = 1
)
SELECT
    ticker, coalesce(fall, 0) AS drawdown_pct,
    min(trade_date) FILTER (adj_close = level) AS peak_date,
    trough_date,
    min(trade_date) FILTER (adj_close >= level AND trade_date > trough_date) AS recovery_date
FROM bars LEFT JOIN troughs USING (ticker)
GROUP BY ticker, fall, trough_date
