WITH shares AS (
    SELECT
        sector, ticker, volume,
        close_price / count(*) OVER (PARTITION BY sector, trade_date) AS part,
        count(DISTINCT trade_date) OVER (PARTITION BY sector) AS sector_days,
        sum(volume) OVER (PARTITION BY sector) AS sector_volume
    FROM {{price_rows}}
    WHERE year(trade_date) BETWEEN 2020 AND 2023 AND sector IS NOT NULL AND close_price IS NOT NULL
)
SELECT
    sector, ticker,
    sum(part) / max(sector_days) AS price_contribution,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
    total_volume / nullif(max(sector_volume), 0) AS volume_share,
    CAST(row_number() OVER (
        PARTITION BY sector ORDER BY round(price_contribution, 6) DESC, ticker NULLS LAST
    ) AS INTEGER) AS place
FROM shares
GROUP BY sector, ticker
