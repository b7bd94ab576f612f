WITH marked AS (
    SELECT
        sector,
        round(avg_close_price, 6) = max(round(avg_close_price, 6)) OVER (PARTITION BY date_only) AS top_price,
        total_volume = max(total_volume) OVER (PARTITION BY date_only) AS top_volume
    FROM {{studied_sector_days}}
)
SELECT
    sector, count(*) AS day_count,
    count(*) FILTER (top_price) AS days_top_price,
    count(*) FILTER (top_volume) AS days_top_volume,
    count(*) FILTER (top_price AND top_volume) AS days_top_both
FROM marked
GROUP BY sector
