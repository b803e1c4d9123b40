-- Users and monthly spend per sign-up month and plan.
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, subscription_type,
       CAST(count(*) AS BIGINT) AS users,
       CAST(count(DISTINCT nullif(email, '')) AS BIGINT) AS distinct_emails,
       CAST(sum(monthly_spend) AS DECIMAL(28, 2)) AS total_spend,
       CAST(sum(monthly_spend) AS DOUBLE) / count(monthly_spend) AS avg_spend
FROM users_csv
GROUP BY 1, 2
