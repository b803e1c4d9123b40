-- Per landed file: accepted rows and rows whose spend is negative or over 100 times their plan's median.
WITH accepted AS (
  SELECT src_file, subscription_type, monthly_spend FROM classified WHERE reason IS NULL
), ranked AS (
  SELECT subscription_type, monthly_spend,
         row_number() OVER (PARTITION BY subscription_type ORDER BY monthly_spend) AS pos,
         count(*) OVER (PARTITION BY subscription_type) AS n
  FROM accepted
), medians AS (
  SELECT subscription_type, max(monthly_spend) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS median
  FROM ranked GROUP BY subscription_type
), flagged AS (
  SELECT a.src_file, a.monthly_spend,
         a.monthly_spend < 0 OR (m.median > 0 AND a.monthly_spend > m.median * 100) AS outlier
  FROM accepted a LEFT JOIN medians m ON a.subscription_type IS NOT DISTINCT FROM m.subscription_type
)
SELECT src_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE outlier) AS BIGINT) AS outliers,
       CAST(sum(monthly_spend) FILTER (WHERE outlier) AS DECIMAL(28, 2)) AS outlier_spend,
       max(monthly_spend) AS max_spend
FROM flagged GROUP BY src_file
