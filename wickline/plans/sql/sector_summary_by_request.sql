WITH ranges AS (
    SELECT start_date, end_date, count(DISTINCT request_id) AS request_count
    FROM view_requests WHERE panel = 'sectors' GROUP BY ALL
)
SELECT
    start_date, end_date, sector, request_count, count(*) AS day_count, avg(avg_close_price) AS avg_close_price,
    CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume,
    coalesce(sum(total_volume), 0) / 1e9 AS total_volume_billion
FROM ranges JOIN {{sector_days}} ON date_only BETWEEN start_date AND end_date
WHERE sector IS NOT NULL
GROUP BY ALL
