WITH checked AS (
    SELECT
        *,
        list_count([open_price, high_price, low_price, close_price]) = 4 AS is_complete,
        least(open_price, high_price, low_price, close_price) AS lowest,
        greatest(open_price, high_price, low_price, close_price) AS highest,
        max(row_id) OVER (PARTITION BY ticker, trade_date) AS last_row_id
    FROM {{price_rows}}
)
SELECT
    CAST(year(trade_date) AS INTEGER) AS trade_year, sector, count(*) AS row_count,
    count(*) FILTER (ticker IS NULL OR trim(ticker, ' ') = '') AS no_ticker,
    count(*) FILTER (NOT is_complete) AS missing_price,
    count(*) FILTER (lowest <= 0) AS nonpositive_price,
    count(*) FILTER (is_complete AND (high_price < highest OR low_price > lowest)) AS bad_candle,
    count(*) FILTER (volume IS NULL OR volume < 0) AS bad_volume,
    count(*) FILTER (ticker IS NOT NULL AND trade_date IS NOT NULL AND row_id < last_row_id) AS superseded
FROM checked
GROUP BY ALL
