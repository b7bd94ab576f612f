-- What a keyed topic must report of each message, whichever partition its key is given.
SELECT
    msg_id, tick_messages.msg_ts, ticker AS message_key, octet_length(payload) AS payload_bytes,
    CASE WHEN ticker IS NOT NULL THEN lag(msg_id) OVER in_order END AS prev_msg_id,
    ticker IS NOT NULL AND max(tick_messages.msg_ts) OVER in_order > tick_messages.msg_ts AS out_of_order
FROM tick_messages JOIN {{message_fields}} USING (msg_id)
WINDOW in_order AS (PARTITION BY ticker ORDER BY msg_id)
