WITH listings AS (
    SELECT
        ticker, row_number() OVER (ORDER BY min(trade_date), ticker) AS place,
        min(trade_date) AS first_date, max(trade_date) AS last_date,
        last(company_name ORDER BY trade_date, row_id) FILTER (company_name IS NOT NULL) AS company_name,
        last(sector ORDER BY trade_date, row_id) FILTER (sector IS NOT NULL) AS sector,
        last(industry ORDER BY trade_date, row_id) FILTER (industry IS NOT NULL) AS industry
    FROM {{price_rows}}
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ticker
)
SELECT *, CASE WHEN 'AAPL' IN (SELECT ticker FROM listings) THEN ticker = 'AAPL' ELSE place = 1 END AS is_default
FROM listings
