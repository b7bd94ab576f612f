WITH landed AS {{load_landed_ticks}}
SELECT
    ticker,
    count(line_id) AS live_rows,
    CASE WHEN live_rows > 0 THEN 'LIVE' WHEN EXISTS (FROM landed) THEN 'NO_TICKS' ELSE 'WAITING' END AS status
FROM (SELECT DISTINCT ticker FROM daily_prices WHERE ticker IS NOT NULL)
LEFT JOIN landed USING (ticker)
GROUP BY ticker
