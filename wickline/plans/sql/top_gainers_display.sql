SELECT
    ticker AS "Ticker", company_name AS "Company_Name", close_end AS "Close Price (End)",
    change_label AS "% Change", volume_label AS "Total Volume"
FROM {{top_gainers}}
ORDER BY place
