WITH checked AS (
    SELECT
        msg_id, ticker,
        CASE
            WHEN NOT is_object THEN 'not_json'
            WHEN ticker IS NULL OR trim(ticker, ' ') = '' THEN 'no_ticker'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN list_count([open_price, high_price, low_price, close_price, volume]) < 5 THEN 'missing_number'
            WHEN high_price < greatest(open_price, close_price, low_price) OR low_price > least(open_price, close_price)
            THEN 'bad_candle'
            WHEN volume < 0 THEN 'negative_volume'
        END AS reason
    FROM {{message_fields}}
)
SELECT msg_id, ticker, reason IS NULL AS accepted, reason FROM checked
