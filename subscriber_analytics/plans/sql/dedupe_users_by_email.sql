SELECT email, src_file, line_no
FROM report_view
WHERE email IS NOT NULL AND age IS NOT NULL AND monthly_spend IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY landed_at, src_file, line_no) = 1
