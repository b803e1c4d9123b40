WITH ranked AS (
  SELECT subscription_type, monthly_spend,
         row_number() OVER (PARTITION BY subscription_type ORDER BY monthly_spend) AS pos,
         count(*) OVER (PARTITION BY subscription_type) AS n
  FROM users_csv
)
SELECT subscription_type, CAST(max(n) AS BIGINT) AS n, min(monthly_spend) AS min_spend,
       max(monthly_spend) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(monthly_spend) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90,
       max(monthly_spend) AS max_spend
FROM ranked GROUP BY subscription_type
