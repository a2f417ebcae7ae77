-- uses: valid_city_rows, city_population
SELECT country, CAST(position AS INTEGER) AS position, city, population FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY population DESC, encode(city)) AS position
  FROM city_population)
WHERE position <= 5
