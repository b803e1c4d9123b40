-- Per plan of the first inactive row: emails seen inactive, and how many arrive active in a later delivery.
WITH ordered AS (
  SELECT email, subscription_type, is_active,
         row_number() OVER (ORDER BY landed_at, src_file, line_no) AS ord,
         dense_rank() OVER (ORDER BY landed_at, src_file) AS delivery
  FROM classified
  WHERE reason IS NULL AND email <> ''
), per_email AS (
  SELECT email,
         min(delivery) FILTER (WHERE NOT is_active) AS first_off,
         max(delivery) FILTER (WHERE is_active) AS last_on,
         arg_min(subscription_type, ord) FILTER (WHERE NOT is_active) AS plan
  FROM ordered GROUP BY email
)
SELECT plan AS subscription_type, CAST(count(*) AS BIGINT) AS inactive_users,
       CAST(count(*) FILTER (WHERE last_on > first_off) AS BIGINT) AS reactivated,
       CAST(count(*) FILTER (WHERE last_on > first_off) AS DOUBLE) / count(*) AS reactivation_rate
FROM per_email WHERE first_off IS NOT NULL
GROUP BY plan
