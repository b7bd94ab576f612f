SELECT
    trade_date AS date_only, sector, count(*) AS ticker_count,
    avg(close_price) AS avg_close_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM {{latest_price_rows}}
GROUP BY ALL
