SELECT country, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS position
FROM users_csv WHERE country IS NOT NULL GROUP BY country
