SELECT subscription_type, avg(CAST(age AS DOUBLE)) AS age,
       CAST(row_number() OVER (ORDER BY subscription_type) AS INTEGER) AS position
FROM users_csv WHERE subscription_type IS NOT NULL AND age IS NOT NULL GROUP BY subscription_type
