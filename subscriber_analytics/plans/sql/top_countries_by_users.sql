SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank, country, CAST(count(*) AS BIGINT) AS users
  FROM users_csv WHERE country IS NOT NULL AND country <> '' GROUP BY country
) WHERE rank <= 10
