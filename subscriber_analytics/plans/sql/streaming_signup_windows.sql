WITH files AS (
  SELECT src_file, min(landed_at) AS landed_at, count(*) AS rows,
         CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_date
  FROM raw_users GROUP BY src_file
), judged AS (
  SELECT *, business_date < max(business_date) OVER (ORDER BY landed_at, src_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS late
  FROM files
)
SELECT business_date, CAST(coalesce(sum(rows) FILTER (WHERE NOT coalesce(late, false)), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(rows) FILTER (WHERE coalesce(late, false)), 0) AS BIGINT) AS late_rows
FROM judged GROUP BY business_date
