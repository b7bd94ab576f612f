SELECT ticker, trade_date, origin, open_price, high_price, low_price, close_price, volume
FROM (
    SELECT *, 'history' AS origin FROM {{price_rows}} WHERE trade_date < DATE '2024-01-01'
    UNION ALL BY NAME
    SELECT ticks.*, written_ts, 'live' AS origin FROM {{load_landed_ticks}} AS ticks JOIN landed_lines USING (line_id)
)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY origin = 'live' DESC, written_ts DESC, line_id DESC, row_id DESC
) = 1
