WITH paid AS (
  SELECT email, landed_at, src_file, line_no, date_trunc('month', timezone('UTC', landed_at)) AS landed_month,
         CASE WHEN is_active AND monthly_spend > 0 THEN monthly_spend ELSE 0 END AS amount
  FROM classified WHERE reason IS NULL AND email <> ''
), months AS (
  SELECT unnest(generate_series(min(landed_month), max(landed_month), INTERVAL 1 MONTH)) AS month FROM paid
), month_ends AS (
  SELECT month, email, amount FROM months JOIN paid ON landed_month <= month
  QUALIFY row_number() OVER (PARTITION BY month, email ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1
), moves AS (
  SELECT month, amount, coalesce(lag(amount) OVER (PARTITION BY email ORDER BY month), 0) AS before,
         coalesce(max(amount) OVER (PARTITION BY email ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS highest
  FROM month_ends
)
SELECT strftime(month, '%Y-%m') AS month, sum(before) AS opening,
       coalesce(sum(amount) FILTER (WHERE before = 0 AND highest = 0), 0) AS new_revenue,
       coalesce(sum(amount) FILTER (WHERE before = 0 AND highest > 0), 0) AS returned,
       coalesce(sum(amount - before) FILTER (WHERE before > 0 AND amount > before), 0) AS expansion,
       coalesce(sum(amount - before) FILTER (WHERE amount > 0 AND amount < before), 0) AS contraction,
       coalesce(sum(-before) FILTER (WHERE before > 0 AND amount = 0), 0) AS lost,
       sum(amount) AS closing
FROM moves GROUP BY month
