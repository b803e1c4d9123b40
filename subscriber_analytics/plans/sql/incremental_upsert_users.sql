SELECT email, name, age, country, city, signup_date, last_login, is_active, subscription_type, monthly_spend,
       src_file, line_no, landed_at
FROM classified
WHERE reason IS NULL AND email <> ''
QUALIFY row_number() OVER (PARTITION BY email ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1
