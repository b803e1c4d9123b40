SELECT reason, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT src_file) AS BIGINT) AS files,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM raw_users) AS share
FROM classified WHERE reason IS NOT NULL GROUP BY reason
