-- Paying users idle for more than 90 days at 2026-01-01, per plan.
SELECT subscription_type, CAST(count(*) AS BIGINT) AS users,
       CAST(count(DISTINCT nullif(email, '')) AS BIGINT) AS distinct_emails,
       CAST(sum(monthly_spend) AS DECIMAL(28, 2)) AS spend_at_risk
FROM users_csv
WHERE monthly_spend > 0 AND DATE '2026-01-01' - last_login > 90
GROUP BY subscription_type
