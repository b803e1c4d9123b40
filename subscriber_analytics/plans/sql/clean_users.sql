SELECT src_file, line_no, name, email, age, country, city, signup_date, last_login, is_active, subscription_type, monthly_spend
FROM classified
WHERE reason IS NULL
