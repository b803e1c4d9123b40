-- Raw rows as a typed CSV reader sees them: '' is null, age int, spend double, text kept as typed.
SELECT src_file, line_no, landed_at,
       nullif(name, '') AS name,
       nullif(email, '') AS email,
       CASE WHEN regexp_full_match(regexp_replace(age, '@TRIM@', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(age, '@TRIM@', '', 'g') AS INTEGER) END AS age,
       nullif(country, '') AS country,
       nullif(city, '') AS city,
       nullif(signup_date, '') AS signup_date,
       nullif(last_login, '') AS last_login,
       nullif(is_active, '') AS is_active,
       nullif(subscription_type, '') AS subscription_type,
       CASE WHEN regexp_full_match(regexp_replace(monthly_spend, '@TRIM@', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(regexp_replace(monthly_spend, '@TRIM@', '', 'g') AS DOUBLE) END AS monthly_spend
FROM raw_users
