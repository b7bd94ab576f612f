WITH ranges AS (
    SELECT DISTINCT start_date, end_date FROM view_requests
    WHERE panel = 'gainers' AND end_date - start_date BETWEEN 0 AND 31
),
moves AS (
    SELECT
        start_date, end_date, ticker, company_name,
        first(open_price ORDER BY trade_date, row_id) FILTER (open_price IS NOT NULL) AS open_start,
        last(close_price ORDER BY trade_date, row_id) FILTER (close_price IS NOT NULL) AS close_end,
        CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
        (close_end - open_start) / nullif(open_start, 0) * 100 AS pct_change
    FROM {{price_rows}} JOIN ranges ON trade_date BETWEEN start_date AND end_date
    WHERE ticker IS NOT NULL AND company_name IS NOT NULL
    GROUP BY start_date, end_date, ticker, company_name
)
SELECT
    start_date, end_date,
    CAST(row_number() OVER (
        PARTITION BY start_date, end_date ORDER BY pct_change DESC NULLS LAST, ticker, company_name
    ) AS INTEGER) AS place,
    * EXCLUDE (start_date, end_date)
FROM moves
QUALIFY place <= 10
