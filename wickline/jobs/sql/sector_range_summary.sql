WITH days AS {{sector_days}}
SELECT
    sector, (SELECT min(date_only) FROM days) AS range_start, (SELECT max(date_only) FROM days) AS range_end,
    avg(avg_close_price) AS avg_close_price,
    CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume,
    coalesce(sum(total_volume), 0) / 1e9 AS total_volume_billion
FROM days
WHERE sector IS NOT NULL AND date_only IS NOT NULL
GROUP BY sector
