-- Failure counts of every declared check on the staging and analytics models.
WITH analytics AS (
  SELECT subscription_type, count(*) AS user_count FROM users_csv GROUP BY subscription_type
), cells AS (
  SELECT 'stg_users_csv' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM users_csv
  UNION ALL SELECT 'stg_users_csv', 'email', CAST(email AS VARCHAR) FROM users_csv
  UNION ALL SELECT 'stg_users_csv', 'age', CAST(age AS VARCHAR) FROM users_csv
  UNION ALL SELECT 'stg_users_csv', 'subscription_type', CAST(subscription_type AS VARCHAR) FROM users_csv
  UNION ALL SELECT 'stg_users_csv', 'name', CAST(name AS VARCHAR) FROM users_csv
  UNION ALL SELECT 'stg_users_csv', 'country', CAST(country AS VARCHAR) FROM users_csv
  UNION ALL SELECT 'users_analytics', 'user_count', CAST(user_count AS VARCHAR) FROM analytics
  UNION ALL SELECT 'users_analytics', 'subscription_type', CAST(subscription_type AS VARCHAR) FROM analytics
), failures AS (
  SELECT q.check_id,
         CASE q.check_name
           WHEN 'not_null' THEN (SELECT count(*) FROM cells c WHERE c.model = q.model AND c.column_name = q.column_name AND c.value IS NULL)
           WHEN 'unique' THEN (SELECT count(*) FROM (SELECT c.value FROM cells c WHERE c.model = q.model AND c.column_name = q.column_name AND c.value IS NOT NULL GROUP BY c.value HAVING count(*) > 1))
           WHEN 'accepted_values' THEN (SELECT count(DISTINCT c.value) FROM cells c WHERE c.model = q.model AND c.column_name = q.column_name AND c.value IS NOT NULL AND NOT list_contains(q.accepted_values, c.value))
         END AS failures
  FROM quality_checks q
)
SELECT q.check_id, q.model, q.column_name, q.check_name, CAST(f.failures AS BIGINT) AS failures, f.failures = 0 AS passed
FROM quality_checks q JOIN failures f USING (check_id)
