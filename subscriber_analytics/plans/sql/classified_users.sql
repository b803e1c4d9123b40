-- Every raw user row with its typed columns and the first reason it fails (null when accepted).
SELECT *,
       CASE
         WHEN raw_name IS NULL OR raw_email IS NULL OR raw_age IS NULL OR raw_country IS NULL OR raw_city IS NULL
           OR raw_signup_date IS NULL OR raw_last_login IS NULL OR raw_is_active IS NULL
           OR raw_subscription_type IS NULL OR raw_monthly_spend IS NULL THEN 'malformed_row'
         WHEN age IS NULL THEN 'age'
         WHEN monthly_spend IS NULL THEN 'monthly_spend'
         WHEN signup_date IS NULL THEN 'signup_date'
         WHEN last_login IS NULL THEN 'last_login'
       END AS reason
FROM (
  SELECT src_file, line_no, landed_at,
         name AS raw_name, email AS raw_email, age AS raw_age, country AS raw_country, city AS raw_city,
         signup_date AS raw_signup_date, last_login AS raw_last_login, is_active AS raw_is_active,
         subscription_type AS raw_subscription_type, monthly_spend AS raw_monthly_spend,
         upper(replace(regexp_replace(name, '@TRIM@', '', 'g'), 'ß', 'SS')) AS name,
         lower(regexp_replace(email, '@TRIM@', '', 'g')) AS email,
         CASE WHEN regexp_full_match(regexp_replace(age, '@TRIM@', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(age, '@TRIM@', '', 'g') AS INTEGER) END AS age,
         regexp_replace(country, '@TRIM@', '', 'g') AS country,
         regexp_replace(city, '@TRIM@', '', 'g') AS city,
         CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(signup_date, '0000')
              THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
         CASE WHEN regexp_full_match(last_login, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(last_login, '0000')
              THEN CAST(try_strptime(last_login, '%Y-%m-%d') AS DATE) END AS last_login,
         coalesce(lower(regexp_replace(is_active, '@TRIM@', '', 'g')) IN ('true', '1', 'yes'), false) AS is_active,
         upper(replace(substr(subscription_type, 1, 1), 'ß', 'SS')) || lower(substr(subscription_type, 2)) AS subscription_type,
         CASE WHEN regexp_full_match(regexp_replace(monthly_spend, '@TRIM@', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(printf('%.2f', TRY_CAST(regexp_replace(monthly_spend, '@TRIM@', '', 'g') AS DOUBLE)) AS DECIMAL(18, 2))
         END AS monthly_spend
  FROM raw_users
) AS typed
