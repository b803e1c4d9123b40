-- Moves between consecutive plan versions per email, counted per (from, to) pair.
WITH rows AS (
  SELECT email, subscription_type, landed_at, src_file, line_no,
         lag(subscription_type) OVER w AS prev_plan, row_number() OVER w AS rn
  FROM classified
  WHERE reason IS NULL AND email <> ''
  WINDOW w AS (PARTITION BY email ORDER BY landed_at, src_file, line_no)
), starts AS (
  SELECT email, subscription_type,
         row_number() OVER (PARTITION BY email ORDER BY landed_at, src_file, line_no) AS version
  FROM rows WHERE rn = 1 OR prev_plan IS DISTINCT FROM subscription_type
)
SELECT a.subscription_type AS from_plan, b.subscription_type AS to_plan,
       CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT a.email) AS BIGINT) AS users
FROM starts a JOIN starts b ON a.email = b.email AND b.version = a.version + 1
GROUP BY 1, 2
