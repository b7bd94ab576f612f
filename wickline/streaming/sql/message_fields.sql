-- Every message with the tick that it holds.
WITH texts AS (SELECT msg_id, msg_ts, TRY(decode(payload)) AS body FROM tick_messages)
SELECT * FROM {{tick_fields}}
