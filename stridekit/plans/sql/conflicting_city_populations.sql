-- uses: valid_city_rows
SELECT country, city, count(*) AS rows, count(DISTINCT population) AS values,
  min(population) AS min_pop, max(population) AS max_pop
FROM valid_city_rows GROUP BY country, city HAVING count(DISTINCT population) >= 2
