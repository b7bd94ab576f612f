SELECT DISTINCT trade_date FROM {{price_rows}} WHERE trade_date IS NOT NULL
