WITH rows AS (
  SELECT email, subscription_type, landed_at, src_file, line_no,
         lag(subscription_type) OVER w AS prev_plan, row_number() OVER w AS rn
  FROM classified
  WHERE reason IS NULL AND email <> ''
  WINDOW w AS (PARTITION BY email ORDER BY landed_at, src_file, line_no)
), starts AS (
  SELECT email, subscription_type, landed_at, src_file, line_no
  FROM rows WHERE rn = 1 OR prev_plan IS DISTINCT FROM subscription_type
), versions AS (
  SELECT email, subscription_type, landed_at AS valid_from,
         CAST(row_number() OVER (PARTITION BY email ORDER BY landed_at, src_file, line_no) AS INTEGER) AS version,
         lead(landed_at) OVER (PARTITION BY email ORDER BY landed_at, src_file, line_no) AS valid_to
  FROM starts
)
SELECT email, version, subscription_type, valid_from, valid_to, valid_to IS NULL AS is_current FROM versions
