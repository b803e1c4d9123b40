SELECT subscription_type, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, subscription_type) AS INTEGER) AS position
FROM users_csv WHERE subscription_type IS NOT NULL GROUP BY subscription_type
