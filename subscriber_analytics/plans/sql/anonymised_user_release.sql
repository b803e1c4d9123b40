WITH banded AS (
  SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, country, subscription_type, is_active, monthly_spend
  FROM merged_users
), coarsened AS (
  SELECT age_band, CASE WHEN count(*) OVER (PARTITION BY age_band, country, subscription_type) >= 10 THEN country END AS country,
         subscription_type, is_active, monthly_spend
  FROM banded
)
SELECT * FROM coarsened
QUALIFY country IS NOT NULL OR count(*) OVER (PARTITION BY age_band, country, subscription_type) >= 10
