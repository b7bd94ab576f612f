WITH totals AS (
    SELECT
        sector, avg(avg_close_price) AS avg_close_price,
        CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume
    FROM {{studied_sector_days}}
    GROUP BY sector
)
SELECT
    *,
    CAST(rank() OVER (ORDER BY round(avg_close_price, 6) DESC NULLS LAST) AS INTEGER) AS price_rank,
    CAST(rank() OVER (ORDER BY total_volume DESC) AS INTEGER) AS volume_rank,
    volume_rank - price_rank AS rank_gap
FROM totals
