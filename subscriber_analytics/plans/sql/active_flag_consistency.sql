-- Per file and plan: inactive rows with a login within 30 days of the business date, active rows idle over 365 days.
SELECT src_file, subscription_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT is_active AND
            abs(CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) - last_login) <= 30) AS BIGINT) AS inactive_recent,
       CAST(count(*) FILTER (WHERE is_active AND
            CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) - last_login > 365) AS BIGINT) AS active_stale
FROM classified
WHERE reason IS NULL
GROUP BY src_file, subscription_type
