-- Rejected rows and rate per reason and business day; days without rejects get one null-reason row.
WITH dated AS (
  SELECT CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_date, reason
  FROM classified
), per_reason AS (
  SELECT business_date, reason, count(*) AS n FROM dated GROUP BY 1, 2
), per_day AS (
  SELECT business_date, sum(n) AS rows, count(*) FILTER (WHERE reason IS NOT NULL) AS reasons FROM per_reason GROUP BY 1
)
SELECT p.business_date, CAST(d.rows AS BIGINT) AS rows, p.reason,
       CAST(CASE WHEN p.reason IS NOT NULL THEN p.n ELSE 0 END AS BIGINT) AS rejected,
       CAST(CASE WHEN p.reason IS NOT NULL THEN p.n ELSE 0 END AS DOUBLE) / d.rows AS reject_rate
FROM per_reason p JOIN per_day d USING (business_date)
WHERE p.reason IS NOT NULL OR d.reasons = 0
