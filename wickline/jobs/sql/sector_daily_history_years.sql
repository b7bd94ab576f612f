SELECT * FROM {{sector_days}} WHERE year(date_only) BETWEEN 2020 AND 2023
