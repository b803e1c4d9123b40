SELECT subscription_type, CAST(avg(DATE '2026-01-01' - last_login) AS FLOAT) AS avg_days_inactive
FROM inactivity_rows
GROUP BY subscription_type
