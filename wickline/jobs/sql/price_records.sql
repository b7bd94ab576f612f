-- Every delivered record with its typed fields, and the reason why it cannot be placed, if there is one.
WITH split AS (
    SELECT
        line_id, delivered_ts,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
    FROM price_lines
    WHERE line_text NOT IN ('', 'Date,Ticker,Company_Name,Sector,Industry,Open,High,Low,Close,Adj_Close,Volume')
),
typed AS (
    SELECT
        *,
        list_transform(
            fields,
            lambda field: CASE
                WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(TRY_CAST(field AS DOUBLE))
                THEN TRY_CAST(field AS DOUBLE)
            END
        ) AS numbers
    FROM split
)
SELECT
    line_id, delivered_ts,
    CASE
        WHEN regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(fields[1] AS DATE)
        WHEN regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        THEN CAST(make_timestamp(epoch_us(TRY_CAST(fields[1] AS TIMESTAMPTZ))) AS DATE)
    END AS trade_date,
    fields[2] AS ticker, fields[3] AS company_name, fields[4] AS sector, fields[5] AS industry,
    numbers[6] AS open_price, numbers[7] AS high_price, numbers[8] AS low_price, numbers[9] AS close_price,
    numbers[10] AS adj_close,
    CASE WHEN numbers[11] = floor(numbers[11]) THEN TRY_CAST(fields[11] AS BIGINT) END AS volume,
    CASE
        WHEN len(fields) <> 11 THEN 'field_count'
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN ticker IS NULL THEN 'no_ticker'
    END AS reason
FROM typed
