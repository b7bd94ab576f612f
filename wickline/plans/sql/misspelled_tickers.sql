WITH history AS (
    SELECT ticker, count(*) AS history_rows FROM daily_prices GROUP BY ticker
), live AS (
    SELECT ticker, count(*) AS live_rows FROM live_ticks GROUP BY ticker
), spellings AS (
    SELECT ticker, coalesce(history_rows, 0) AS history_rows, coalesce(live_rows, 0) AS live_rows
    FROM history FULL JOIN live USING (ticker)
    WHERE trim(ticker, ' ') <> ''
)
SELECT ticker, first(ticker) OVER same_symbol AS usual_ticker, history_rows, live_rows
FROM spellings
WINDOW same_symbol AS (PARTITION BY upper(trim(ticker, ' ')) ORDER BY history_rows DESC, live_rows DESC, ticker)
QUALIFY ticker <> usual_ticker
