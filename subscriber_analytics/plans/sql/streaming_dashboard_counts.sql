SELECT 'subscription' AS panel, subscription_type AS key, CAST(count(*) AS BIGINT) AS count
FROM classified WHERE reason IS NULL AND subscription_type IS NOT NULL GROUP BY subscription_type
UNION ALL
SELECT 'country', country, CAST(count(*) AS BIGINT) FROM classified WHERE reason IS NULL AND country IS NOT NULL GROUP BY country
