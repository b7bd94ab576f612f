WITH present AS (
    SELECT ticker, trade_date AS seen, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS seen_next
    FROM {{latest_price_rows}}
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM present JOIN {{market_days}} ON trade_date > seen AND trade_date < seen_next
GROUP BY ticker, seen
