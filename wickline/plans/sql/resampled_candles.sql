SELECT
    ticker, grain, CAST(date_trunc(grain, trade_date) AS DATE) AS period_start,
    arg_min(open_price, trade_date) FILTER (open_price > 0) AS open_price,
    max(high_price) FILTER (high_price > 0) AS high_price,
    min(low_price) FILTER (low_price > 0) AS low_price,
    arg_max(close_price, trade_date) AS close_price,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM {{close_bars}})
GROUP BY ALL
