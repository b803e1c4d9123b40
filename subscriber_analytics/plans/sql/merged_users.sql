-- The latest accepted row of each email.
SELECT * FROM classified
WHERE reason IS NULL AND email <> ''
QUALIFY row_number() OVER (PARTITION BY email ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1
