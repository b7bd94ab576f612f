-- Every price row with its UTC day, and with non-finite prices as null.
SELECT
    row_id, ticker, company_name, sector, industry, volume,
    CAST(make_timestamp(epoch_us(trade_ts)) AS DATE) AS trade_date,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
FROM daily_prices
