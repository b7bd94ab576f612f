-- Mean close and total volume per day and sector, with null as a group in both.
SELECT
    trade_date AS date_only, sector,
    avg(close_price) AS avg_close_price, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS row_count
FROM {{price_rows}}
GROUP BY ALL
