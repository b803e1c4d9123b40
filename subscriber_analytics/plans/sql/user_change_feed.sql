WITH per_file AS (
  SELECT * FROM classified WHERE reason IS NULL AND email <> ''
  QUALIFY row_number() OVER (PARTITION BY email, src_file ORDER BY landed_at DESC, line_no DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w = 1 AS is_new, list_filter([
         CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
         CASE WHEN age IS DISTINCT FROM lag(age) OVER w THEN 'age' END,
         CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END,
         CASE WHEN city IS DISTINCT FROM lag(city) OVER w THEN 'city' END,
         CASE WHEN signup_date IS DISTINCT FROM lag(signup_date) OVER w THEN 'signup_date' END,
         CASE WHEN last_login IS DISTINCT FROM lag(last_login) OVER w THEN 'last_login' END,
         CASE WHEN is_active IS DISTINCT FROM lag(is_active) OVER w THEN 'is_active' END,
         CASE WHEN subscription_type IS DISTINCT FROM lag(subscription_type) OVER w THEN 'subscription_type' END,
         CASE WHEN monthly_spend IS DISTINCT FROM lag(monthly_spend) OVER w THEN 'monthly_spend' END], lambda c: c IS NOT NULL) AS differing
  FROM per_file WINDOW w AS (PARTITION BY email ORDER BY landed_at, src_file)
)
SELECT email, src_file, landed_at, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN is_new THEN [] ELSE differing END AS changed_columns,
       name, age, country, city, signup_date, last_login, is_active, subscription_type, monthly_spend
FROM compared WHERE is_new OR len(differing) > 0
