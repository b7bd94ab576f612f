WITH published AS (
    SELECT ticker, count(*) AS messages FROM {{price_rows}} WHERE year(trade_date) BETWEEN 2024 AND 2026 GROUP BY ticker
)
SELECT
    ticker, 2 * coalesce(max(messages), 0) AS landed_rows,
    count(*) FILTER (year(trade_date) < 2024) AS history_days,
    count(*) FILTER (year(trade_date) >= 2024) AS live_days,
    max(trade_date) AS last_date, last(close_price ORDER BY trade_date) AS last_close,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
FROM {{latest_price_rows}} LEFT JOIN published USING (ticker)
WHERE year(trade_date) <= 2026
GROUP BY ticker
