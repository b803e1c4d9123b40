SELECT CAST(subscription_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_records
FROM users_csv
WHERE subscription_type IS NOT NULL
  AND NOT list_contains((SELECT accepted_values FROM quality_checks WHERE check_name = 'accepted_values' AND column_name = 'subscription_type' ORDER BY check_id LIMIT 1), subscription_type)
GROUP BY subscription_type
