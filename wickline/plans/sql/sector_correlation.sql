WITH days AS {{sector_return_index}}
SELECT
    CAST(year(a.trade_date) AS INTEGER) AS trade_year, a.sector AS sector_a, b.sector AS sector_b,
    count(*) AS day_count,
    CASE
        WHEN min(a.mean_return) < max(a.mean_return) AND min(b.mean_return) < max(b.mean_return)
        THEN corr(a.mean_return, b.mean_return)
    END AS correlation
FROM days AS a JOIN days AS b ON a.trade_date = b.trade_date AND a.sector < b.sector
GROUP BY ALL
HAVING count(*) >= 20
