SELECT line_id, file_name, trade_date, ticker, open_price, high_price, low_price, close_price, volume
FROM {{landed_fields}}
WHERE has_text AND file_name IN (SELECT file_name FROM {{landed_file_audit}} WHERE status = 'accepted')
