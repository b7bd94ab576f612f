WITH spans AS (
    SELECT
        ticker, close_price, trade_date AS price_date,
        coalesce(lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date), trade_date + 1) AS next_date
    FROM {{close_bars}}
)
SELECT ticker, trade_date, close_price, price_date, price_date < trade_date AS is_filled
FROM spans JOIN {{market_days}} ON trade_date >= price_date AND trade_date < next_date
