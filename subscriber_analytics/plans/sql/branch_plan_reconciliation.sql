WITH kept AS (
  SELECT * FROM report_view
  WHERE email IS NOT NULL AND age IS NOT NULL AND monthly_spend IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY landed_at, src_file, line_no) = 1
), report AS (
  SELECT upper(substr(subscription_type, 1, 1)) || lower(substr(subscription_type, 2)) AS plan, CAST(count(*) AS BIGINT) AS n
  FROM kept GROUP BY 1
), warehouse AS (
  SELECT subscription_type AS plan, CAST(count(*) AS BIGINT) AS n FROM users_csv GROUP BY 1
)
SELECT coalesce(r.plan, w.plan) AS plan, coalesce(r.n, 0) AS report_users, coalesce(w.n, 0) AS warehouse_users,
       coalesce(w.n, 0) - coalesce(r.n, 0) AS difference
FROM report r FULL OUTER JOIN warehouse w ON r.plan IS NOT DISTINCT FROM w.plan
