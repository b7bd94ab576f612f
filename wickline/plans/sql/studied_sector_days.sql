SELECT * FROM {{sector_days}} WHERE sector IS NOT NULL AND year(date_only) BETWEEN 2020 AND 2023
