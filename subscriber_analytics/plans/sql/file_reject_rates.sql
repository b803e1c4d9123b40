WITH per_reason AS (
  SELECT src_file, reason, count(*) AS n, min(landed_at) AS landed_at FROM classified GROUP BY src_file, reason
), ranked AS (
  SELECT src_file, reason,
         row_number() OVER (PARTITION BY src_file ORDER BY n DESC,
           CASE reason WHEN 'malformed_row' THEN 0 WHEN 'age' THEN 1 WHEN 'monthly_spend' THEN 2 WHEN 'signup_date' THEN 3 ELSE 4 END) AS r
  FROM per_reason WHERE reason IS NOT NULL
)
SELECT p.src_file, min(p.landed_at) AS landed_at, CAST(sum(p.n) AS BIGINT) AS rows,
       CAST(coalesce(sum(p.n) FILTER (WHERE p.reason IS NOT NULL), 0) AS BIGINT) AS rejected,
       CAST(coalesce(sum(p.n) FILTER (WHERE p.reason IS NOT NULL), 0) AS DOUBLE) / sum(p.n) AS reject_rate,
       (SELECT reason FROM ranked k WHERE k.src_file = p.src_file AND k.r = 1) AS top_reason
FROM per_reason p
GROUP BY p.src_file
