-- Countries arriving in several spellings (case or surrounding space), one row per spelling.
WITH keyed AS (
  SELECT country AS spelling, lower(regexp_replace(country, '@TRIM@', '', 'g')) AS country_key
  FROM raw_users WHERE country IS NOT NULL
), per_spelling AS (
  SELECT country_key, spelling, CAST(count(*) AS BIGINT) AS rows FROM keyed WHERE country_key <> '' GROUP BY 1, 2
), per_key AS (
  SELECT country_key, CAST(count(*) AS BIGINT) AS variants FROM per_spelling GROUP BY 1
)
SELECT s.country_key, s.spelling, s.rows, k.variants
FROM per_spelling s JOIN per_key k USING (country_key)
WHERE k.variants >= 2
