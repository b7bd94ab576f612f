SELECT
    ticker,
    CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS INTEGER) AS place,
    industry, peer, day_count, correlation
FROM {{industry_correlations}}
QUALIFY place <= 3
