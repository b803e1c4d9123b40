WITH files AS (
  SELECT src_file, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
         CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_date
  FROM raw_users GROUP BY src_file
)
SELECT src_file, business_date, landed_at,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - business_date AS INTEGER) AS days_late, rows
FROM files
WHERE CAST(timezone('UTC', landed_at) AS DATE) - business_date > 1
