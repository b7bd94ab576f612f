WITH prices AS {{price_rows}},
moves AS (
    SELECT
        ticker, company_name,
        first(open_price ORDER BY trade_date, row_id) FILTER (open_price IS NOT NULL) AS open_start,
        last(close_price ORDER BY trade_date, row_id) FILTER (close_price IS NOT NULL) AS close_end,
        CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
        (close_end - open_start) / nullif(open_start, 0) * 100 AS pct_change
    FROM prices
    WHERE trade_date >= (SELECT max(trade_date) - 7 FROM prices) AND ticker IS NOT NULL AND company_name IS NOT NULL
    GROUP BY ticker, company_name
)
SELECT
    CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker, company_name) AS INTEGER) AS place,
    *,
    CASE WHEN pct_change > 0 THEN '+' WHEN pct_change < 0 THEN '-' ELSE '' END
        || printf('%.2f%%', abs(pct_change)) AS change_label,
    CASE
        WHEN total_volume >= 1e9 THEN printf('%.2fB', total_volume / 1e9)
        WHEN total_volume >= 1e6 THEN printf('%.2fM', total_volume / 1e6)
        ELSE CAST(total_volume AS VARCHAR)
    END AS volume_label
FROM moves
QUALIFY place <= 10
