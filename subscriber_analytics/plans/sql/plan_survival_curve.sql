WITH tenures AS (
  SELECT subscription_type, CAST((last_login - signup_date) // 30 AS INTEGER) AS tenure, is_active
  FROM merged_users WHERE last_login >= signup_date
), steps AS (
  SELECT subscription_type, tenure, count(*) FILTER (WHERE NOT is_active) AS churned,
         (SELECT count(*) FROM tenures o WHERE o.subscription_type = t.subscription_type AND o.tenure >= t.tenure) AS at_risk
  FROM tenures t GROUP BY subscription_type, tenure
)
SELECT subscription_type, tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY subscription_type ORDER BY tenure) AS survival
FROM steps
