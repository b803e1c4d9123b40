SELECT lower(regexp_replace(email, '@TRIM@', '', 'g')) AS email_key, CAST(count(*) AS BIGINT) AS n_rows,
       min(id) AS first_id, max(id) AS last_id, CAST(count(DISTINCT email) AS BIGINT) AS variants
FROM app_users
WHERE email IS NOT NULL AND lower(regexp_replace(email, '@TRIM@', '', 'g')) <> ''
GROUP BY 1 HAVING count(*) >= 2
