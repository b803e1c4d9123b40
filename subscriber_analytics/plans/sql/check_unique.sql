SELECT CAST(email AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_records
FROM users_csv WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
