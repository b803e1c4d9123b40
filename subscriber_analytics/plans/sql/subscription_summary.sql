-- Revenue report: complete rows, first per exact email in delivery order, then per plan.
WITH kept AS (
  SELECT * FROM report_view
  WHERE email IS NOT NULL AND age IS NOT NULL AND monthly_spend IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY landed_at, src_file, line_no) = 1
)
SELECT subscription_type, CAST(count(*) AS BIGINT) AS nb_users, sum(monthly_spend) AS total_revenue,
       sum(monthly_spend) / count(*) AS avg_spend
FROM kept
GROUP BY subscription_type
