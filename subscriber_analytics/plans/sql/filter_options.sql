WITH opts AS (
  SELECT DISTINCT 'subscription_type' AS dimension, subscription_type AS value FROM users_csv WHERE subscription_type IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'country' AS dimension, country AS value FROM users_csv WHERE country IS NOT NULL
)
SELECT dimension, value AS label, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM opts
