SELECT CAST(count(*) AS BIGINT) AS row_count FROM users_csv
