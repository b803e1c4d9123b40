-- Paying users and revenue per month and plan at the month's close and today, each month worked out anew from all its rows.
WITH rows AS (
  SELECT *, CAST(regexp_extract(src_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
  FROM classified WHERE reason IS NULL AND email <> ''
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE) AS month FROM rows
), latest AS (
  SELECT m.month, v.view, r.subscription_type, r.is_active, r.monthly_spend
  FROM months m
  CROSS JOIN (VALUES ('reported'), ('final')) v(view)
  JOIN rows r ON r.day < m.month + INTERVAL 1 MONTH
    AND (v.view = 'final' OR timezone('UTC', r.landed_at) < m.month + INTERVAL 1 MONTH + INTERVAL 1 DAY)
  QUALIFY row_number() OVER (PARTITION BY m.month, v.view, r.email ORDER BY r.day DESC, r.landed_at DESC, r.src_file DESC, r.line_no DESC) = 1
)
SELECT strftime(month, '%Y-%m') AS month, subscription_type,
       count(*) FILTER (view = 'reported') AS reported_users,
       CAST(coalesce(sum(monthly_spend) FILTER (view = 'reported'), 0) AS DECIMAL(28, 2)) AS reported_revenue,
       count(*) FILTER (view = 'final') AS final_users,
       CAST(coalesce(sum(monthly_spend) FILTER (view = 'final'), 0) AS DECIMAL(28, 2)) AS final_revenue
FROM latest
WHERE is_active AND monthly_spend > 0
GROUP BY ALL
