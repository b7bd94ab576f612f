SELECT
    trade_date, sector, count(*) AS ticker_count,
    avg(close_price) AS avg_close_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM {{latest_ticks}} LEFT JOIN {{ticker_directory}} USING (ticker)
GROUP BY ALL
