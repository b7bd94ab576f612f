WITH RECURSIVE links AS MATERIALIZED (SELECT ticker, peer FROM {{industry_correlations}} WHERE correlation >= 0.6),
reachable (ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM {{adjusted_bars}}
    UNION
    SELECT reachable.ticker, peer FROM reachable JOIN links ON links.ticker = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
