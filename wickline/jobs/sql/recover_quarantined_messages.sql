WITH rejected AS (
    SELECT msg_id, CASE WHEN reason <> 'not_json' THEN TRY_CAST(TRY(decode(payload)) AS JSON) END AS doc
    FROM tick_messages JOIN {{stream_validate_ticks}} USING (msg_id) WHERE NOT accepted
), chosen AS (
    SELECT
        msg_id, name,
        CASE
            WHEN name NOT IN ('Date', 'Ticker')
                AND regexp_full_match(member.value::VARCHAR, '"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"')
            THEN trim(member.value::VARCHAR, '"')
            ELSE member.value::VARCHAR
        END AS spelled
    FROM rejected, json_each(doc) AS member, unnest(['Date', 'Ticker', 'Open', 'High', 'Low', 'Close', 'Volume']) AS fields(name)
    WHERE lower(member.key) = lower(name) AND strlen(member.key) = strlen(name)
    QUALIFY row_number() OVER (PARTITION BY msg_id, name ORDER BY member.key = name DESC, member.id DESC) = 1
), texts AS (
    SELECT msg_id, '{' || string_agg('"' || name || '":' || spelled, ',') || '}' AS body FROM chosen GROUP BY msg_id
), repaired AS (
    SELECT
        msg_id, ticker, trade_date, open_price, greatest(high_price, low_price) AS highest,
        least(high_price, low_price) AS lowest, close_price, volume
    FROM {{tick_fields}}
    WHERE trim(ticker, ' ') <> '' AND trade_date IS NOT NULL AND volume >= 0 AND high_price + low_price IS NOT NULL
        AND open_price BETWEEN lowest AND highest AND close_price BETWEEN lowest AND highest
)
SELECT
    msg_id, ticker IS NOT NULL AS recovered, ticker, trade_date, open_price, highest AS high_price, lowest AS low_price,
    close_price, volume
FROM rejected LEFT JOIN repaired USING (msg_id)
