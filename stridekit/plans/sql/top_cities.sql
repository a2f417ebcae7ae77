-- uses: valid_city_rows
SELECT CAST(row_number() OVER (ORDER BY population DESC, encode(country || ',' || city) DESC) AS INTEGER) AS position,
  country, city, population
FROM (SELECT DISTINCT country, city, population FROM valid_city_rows)
ORDER BY population DESC, encode(country || ',' || city) DESC
LIMIT 10
