SELECT msg_id, msg_ts, date_text AS trade_date, ticker, open_price, high_price, low_price, close_price, volume
FROM {{message_fields}}
