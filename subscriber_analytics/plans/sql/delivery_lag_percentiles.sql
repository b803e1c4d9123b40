WITH files AS (
  SELECT src_file, CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day, min(landed_at) AS landed_at
  FROM raw_users GROUP BY src_file
), lags AS (
  SELECT strftime(day, '%Y-%m') AS month, epoch_us(timezone('UTC', landed_at) - CAST(day AS TIMESTAMP)) / 3600000000 AS hours
  FROM files
), ranked AS (
  SELECT month, hours, row_number() OVER (PARTITION BY month ORDER BY hours) AS pos, count(*) OVER (PARTITION BY month) AS n
  FROM lags
)
SELECT month, max(n) AS files, max(hours) FILTER (WHERE pos = (n + 1) // 2) AS median_hours,
       max(hours) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90_hours
FROM ranked GROUP BY month
