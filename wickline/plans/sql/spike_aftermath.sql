WITH bars AS (
    SELECT
        ticker, trade_date, adj_close, row_number() OVER days AS bar_no,
        (adj_close - lag(adj_close) OVER days) / lag(adj_close) OVER days * 100 AS move
    FROM {{adjusted_bars}}
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
), events AS (
    SELECT *, unnest([1, 5, 20]) AS bars_later FROM bars WHERE move IS NOT NULL
)
SELECT
    year(events.trade_date)::INTEGER AS trade_year,
    CASE WHEN events.move >= 10 THEN 'spike' WHEN events.move <= -10 THEN 'crash' ELSE 'ordinary' END AS kind,
    bars_later, count(*) AS event_count, avg(later.adj_close / events.adj_close - 1) AS mean_return,
    avg((later.adj_close > events.adj_close)::DOUBLE) AS rising_share
FROM events JOIN bars AS later ON later.ticker = events.ticker AND later.bar_no = events.bar_no + bars_later
GROUP BY ALL
