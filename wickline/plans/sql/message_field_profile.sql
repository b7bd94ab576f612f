WITH objects AS (
    SELECT * FROM (SELECT msg_id, msg_ts, TRY_CAST(TRY(decode(payload)) AS JSON) AS doc FROM tick_messages)
    WHERE json_type(doc) = 'OBJECT'
),
members AS (
    SELECT msg_ts, member.key AS field_name, member.type AS kind, CAST(member.value AS VARCHAR) AS spelled
    FROM objects, json_each(doc) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_id, member.key)
)
SELECT
    field_name,
    CASE
        WHEN spelled = '""' THEN 'empty_string'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS value_kind,
    count(*) AS message_count, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
    field_name IN ('Date', 'Ticker', 'Open', 'High', 'Low', 'Close', 'Volume') AS in_schema
FROM members
GROUP BY ALL
