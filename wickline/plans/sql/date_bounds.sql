SELECT
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    greatest(first_date, last_date - 7) AS default_start, count(DISTINCT trade_date) AS day_count
FROM {{price_rows}}
