-- Dashboard panels for plan 'Premium' and no country filter, plus the unfiltered option lists.
WITH f AS (SELECT * FROM users_csv WHERE subscription_type = 'Premium'),
panels AS (
  SELECT 'subscription' AS panel, subscription_type AS key, CAST(count(*) AS DOUBLE) AS value FROM f WHERE subscription_type IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'country', country, CAST(count(*) AS DOUBLE) FROM f WHERE country IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'avg_age', subscription_type, avg(CAST(age AS DOUBLE)) FROM f WHERE subscription_type IS NOT NULL AND age IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'active', CASE WHEN is_active THEN 'true' ELSE 'false' END, CAST(count(*) AS DOUBLE) FROM f WHERE is_active IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT DISTINCT 'subscription_option', subscription_type, CAST(NULL AS DOUBLE) FROM users_csv WHERE subscription_type IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'country_option', country, CAST(NULL AS DOUBLE) FROM users_csv WHERE country IS NOT NULL
)
SELECT panel, key, value,
       CAST(row_number() OVER (PARTITION BY panel ORDER BY CASE WHEN panel IN ('subscription', 'country', 'active') THEN -value END NULLS LAST, key) AS INTEGER) AS position
FROM panels
