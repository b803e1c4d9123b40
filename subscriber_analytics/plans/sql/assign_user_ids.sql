SELECT CAST(row_number() OVER (ORDER BY landed_at, src_file, line_no) AS BIGINT) AS id, src_file, line_no
FROM classified
WHERE reason IS NULL
