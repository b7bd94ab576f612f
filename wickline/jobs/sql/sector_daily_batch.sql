SELECT trade_date AS date_only, sector, avg(close_price) AS avg_close_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM {{price_records}}
GROUP BY ALL
