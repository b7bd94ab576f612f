WITH bars AS (
    SELECT ticker, trade_date, volume FROM {{price_rows}}
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND volume > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date)
)
SELECT
    *,
    median(CAST(volume AS DOUBLE)) OVER (days ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual_volume,
    volume / usual_volume AS surge_ratio
FROM bars
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY row_number() OVER days > 20 AND volume >= 3 * usual_volume
