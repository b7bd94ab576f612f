WITH moves AS (
    SELECT
        CAST(date_trunc('month', trade_date) AS DATE) AS month_start, ticker, company_name,
        first(open_price ORDER BY trade_date, row_id) FILTER (open_price IS NOT NULL) AS open_start,
        last(close_price ORDER BY trade_date, row_id) FILTER (close_price IS NOT NULL) AS close_end,
        CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
        (close_end - open_start) / nullif(open_start, 0) * 100 AS pct_change
    FROM {{price_rows}}
    WHERE trade_date IS NOT NULL AND ticker IS NOT NULL AND company_name IS NOT NULL
    GROUP BY month_start, ticker, company_name
)
SELECT
    month_start,
    CASE WHEN pct_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
    CAST(row_number() OVER (
        PARTITION BY month_start, side ORDER BY abs(pct_change) DESC, ticker, company_name
    ) AS INTEGER) AS place,
    * EXCLUDE (month_start)
FROM moves
WHERE pct_change <> 0
QUALIFY place <= 10
