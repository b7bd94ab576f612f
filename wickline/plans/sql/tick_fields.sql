-- The tick in the column `body` of the enclosing query's `texts`.
SELECT
    * EXCLUDE (doc),
    doc IS NOT NULL AS is_object,
    coalesce(json_exists(doc, '$.Date'), false) AS has_date,
    (doc ->> '$.Date') AS date_text,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date_text AS DATE) END AS trade_date,
    (doc ->> '$.Ticker') AS ticker,
    list_transform(
        json_extract(doc, ['$.Open', '$.High', '$.Low', '$.Close', '$.Volume']),
        lambda item: CASE WHEN isfinite(TRY_CAST(item::VARCHAR AS DOUBLE)) THEN item::VARCHAR::DOUBLE END
    ) AS numbers,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
    CASE WHEN numbers[5] = floor(numbers[5]) THEN TRY_CAST(doc ->> '$.Volume' AS BIGINT) END AS volume
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM texts)
