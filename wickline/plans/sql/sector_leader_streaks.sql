WITH days AS {{studied_sector_days}},
leaders AS (
    SELECT 'price' AS measure, date_only, first(sector ORDER BY round(avg_close_price, 6) DESC, sector) AS sector
    FROM days WHERE avg_close_price IS NOT NULL GROUP BY date_only
    UNION ALL
    SELECT 'volume', date_only, first(sector ORDER BY total_volume DESC, sector)
    FROM days WHERE total_volume IS NOT NULL GROUP BY date_only
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY measure ORDER BY date_only)
            - row_number() OVER (PARTITION BY measure, sector ORDER BY date_only) AS run
    FROM leaders
)
SELECT measure, min(date_only) AS start_date, max(date_only) AS end_date, sector, count(*) AS day_count
FROM runs
GROUP BY measure, sector, run
