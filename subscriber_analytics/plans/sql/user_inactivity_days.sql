SELECT email, subscription_type, last_login, CAST(DATE '2026-01-01' - last_login AS INTEGER) AS days_inactive
FROM inactivity_rows
