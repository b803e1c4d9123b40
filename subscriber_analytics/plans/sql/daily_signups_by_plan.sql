SELECT signup_date, subscription_type, CAST(count(*) AS BIGINT) AS users,
       CAST(count(DISTINCT nullif(email, '')) AS BIGINT) AS distinct_emails
FROM users_csv GROUP BY signup_date, subscription_type
