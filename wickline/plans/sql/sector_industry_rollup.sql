WITH totals AS (
    SELECT
        trade_year,
        ['industry', 'sector', 'market'][1 + grouping(sector) + grouping(industry)] AS grain,
        sector, industry,
        count(*) AS row_count, count(DISTINCT ticker) AS ticker_count, avg(close_price) AS avg_close_price,
        CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
    FROM (SELECT *, CAST(year(trade_date) AS INTEGER) AS trade_year FROM {{price_rows}} WHERE trade_date IS NOT NULL)
    GROUP BY trade_year, ROLLUP (sector, industry)
)
SELECT totals.*, totals.total_volume / nullif(market.total_volume, 0) AS volume_share
FROM totals JOIN totals AS market ON market.trade_year = totals.trade_year AND market.grain = 'market'
