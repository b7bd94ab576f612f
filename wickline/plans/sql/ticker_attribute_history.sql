WITH filled AS (
    SELECT
        ticker, trade_date,
        last_value(company_name IGNORE NULLS) OVER days AS company_name,
        last_value(sector IGNORE NULLS) OVER days AS sector,
        last_value(industry IGNORE NULLS) OVER days AS industry
    FROM {{latest_price_rows}}
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
),
first_days AS (
    SELECT * FROM filled
    QUALIFY [company_name, sector, industry]
        IS DISTINCT FROM lag([company_name, sector, industry]) OVER (PARTITION BY ticker ORDER BY trade_date)
)
SELECT
    ticker, CAST(row_number() OVER days AS INTEGER) AS version_no, company_name, sector, industry,
    trade_date AS valid_from, lead(trade_date) OVER days AS valid_to
FROM first_days
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
