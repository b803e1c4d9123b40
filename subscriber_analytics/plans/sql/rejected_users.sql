SELECT src_file, line_no, reason,
       concat_ws(',', coalesce(raw_name, ''), coalesce(raw_email, ''), coalesce(raw_age, ''), coalesce(raw_country, ''),
                 coalesce(raw_city, ''), coalesce(raw_signup_date, ''), coalesce(raw_last_login, ''),
                 coalesce(raw_is_active, ''), coalesce(raw_subscription_type, ''), coalesce(raw_monthly_spend, '')) AS raw_line
FROM classified
WHERE reason IS NOT NULL
