SELECT lower(regexp_replace(email, '@TRIM@', '', 'g')) AS email_key, CAST(count(DISTINCT email) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows
FROM raw_users
WHERE email IS NOT NULL AND lower(regexp_replace(email, '@TRIM@', '', 'g')) <> ''
GROUP BY 1 HAVING count(DISTINCT email) >= 2
