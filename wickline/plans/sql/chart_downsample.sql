WITH buckets AS (
    SELECT
        ticker, trade_date,
        CAST(
            50 * (row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1)
            // count(*) OVER (PARTITION BY ticker) AS INTEGER
        ) AS bucket_no,
        close_price
    FROM {{close_bars}}
)
SELECT * FROM buckets
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY trade_date),
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY trade_date DESC),
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY close_price, trade_date),
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY close_price DESC, trade_date)
)
