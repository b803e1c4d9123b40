-- Failures of every declared check after each day of deliveries, each day worked out anew from all rows landed by then.
WITH days AS (
  SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date FROM raw_users
), loaded AS (
  SELECT d.landed_date, c.email, c.age, c.name, c.country, c.subscription_type
  FROM days d JOIN classified c ON c.reason IS NULL AND CAST(timezone('UTC', c.landed_at) AS DATE) <= d.landed_date
), analytics AS (
  SELECT landed_date, subscription_type, count(*) AS user_count FROM loaded GROUP BY ALL
), cells AS (
  SELECT landed_date, 'stg_users_csv' AS model, 'email' AS column_name, email AS value FROM loaded
  UNION ALL SELECT landed_date, 'stg_users_csv', 'age', CAST(age AS VARCHAR) FROM loaded
  UNION ALL SELECT landed_date, 'stg_users_csv', 'name', name FROM loaded
  UNION ALL SELECT landed_date, 'stg_users_csv', 'country', country FROM loaded
  UNION ALL SELECT landed_date, 'stg_users_csv', 'subscription_type', subscription_type FROM loaded
  UNION ALL SELECT landed_date, 'users_analytics', 'subscription_type', subscription_type FROM analytics
  UNION ALL SELECT landed_date, 'users_analytics', 'user_count', CAST(user_count AS VARCHAR) FROM analytics
), held AS (
  SELECT landed_date, model, column_name, value, count(*) AS n FROM cells GROUP BY ALL
), failures AS (
  SELECT h.landed_date, q.check_id,
         sum(CASE q.check_name
               WHEN 'not_null' THEN CASE WHEN h.value IS NULL THEN h.n ELSE 0 END
               WHEN 'unique' THEN CASE WHEN h.value IS NOT NULL AND h.n > 1 THEN 1 ELSE 0 END
               ELSE CASE WHEN h.value IS NOT NULL AND NOT list_contains(q.accepted_values, h.value) THEN 1 ELSE 0 END
             END) AS failures
  FROM quality_checks q JOIN held h USING (model, column_name)
  GROUP BY ALL
)
SELECT d.landed_date, q.check_id, q.model, q.column_name, q.check_name,
       CAST(coalesce(f.failures, 0) AS BIGINT) AS failures,
       CAST(coalesce(f.failures, 0) - coalesce(lag(f.failures) OVER (PARTITION BY q.check_id ORDER BY d.landed_date), 0) AS BIGINT) AS new_failures
FROM days d CROSS JOIN quality_checks q LEFT JOIN failures f ON f.landed_date = d.landed_date AND f.check_id = q.check_id
