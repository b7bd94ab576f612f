SELECT
    ticker, trade_date, strftime(trade_date, '%Y-%m') AS trade_month, line_id,
    open_price, high_price, low_price, close_price, volume,
    count(*) OVER (PARTITION BY ticker, trade_date) AS version_count
FROM {{landed_fields}}
WHERE ends_with(file_name, '.json') AND ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY written_ts DESC, line_id DESC) = 1
