-- Rows the inactivity report keeps, with the login parsed leniently.
SELECT email, subscription_type,
       CASE WHEN regexp_full_match(regexp_replace(last_login, '@TRIM@', '', 'g'), '(?s)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?')
             AND NOT starts_with(regexp_replace(last_login, '@TRIM@', '', 'g'), '0000')
            THEN CAST(try_strptime(regexp_extract(regexp_replace(last_login, '@TRIM@', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d') AS DATE)
       END AS last_login
FROM report_view
WHERE email IS NOT NULL AND last_login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY landed_at, src_file, line_no) = 1
