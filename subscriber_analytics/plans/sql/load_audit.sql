SELECT CAST(count(*) AS BIGINT) AS extracted,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded
FROM classified
