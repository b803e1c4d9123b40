SELECT is_active, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, is_active) AS INTEGER) AS position
FROM users_csv WHERE is_active IS NOT NULL GROUP BY is_active
