WITH closes AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, arg_max(adj_close, trade_date) AS level
    FROM {{adjusted_bars}}
    GROUP BY ALL
),
returns AS (
    SELECT this.ticker, this.month_start, this.level / earlier.level - 1 AS change
    FROM closes AS this
    JOIN closes AS earlier ON earlier.ticker = this.ticker AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
),
ranked AS (
    SELECT
        *,
        5 * (row_number() OVER (PARTITION BY month_start ORDER BY change DESC, ticker) - 1)
            // count(*) OVER (PARTITION BY month_start) + 1 AS fifth
    FROM returns
)
SELECT
    ranked.month_start, CAST(fifth AS INTEGER) AS quintile,
    count(*) AS ticker_count, avg(ranked.change) AS mean_return,
    count(later.change) AS next_count, avg(later.change) AS mean_next_return
FROM ranked
LEFT JOIN returns AS later ON later.ticker = ranked.ticker AND later.month_start = ranked.month_start + INTERVAL 1 MONTH
GROUP BY ALL
