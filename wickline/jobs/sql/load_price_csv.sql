WITH records AS {{price_records}}
SELECT line_id, reason FROM records WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (delivered_ts) FROM records WHERE reason IS NULL
