-- uses: valid_city_rows, city_population
SELECT population,
  CASE WHEN population = 0 THEN 0 ELSE CAST(pow(10, length(CAST(population AS VARCHAR)) - 1) AS BIGINT) END AS lo,
  CASE WHEN population = 0 THEN 0 ELSE CAST(pow(10, length(CAST(population AS VARCHAR))) AS BIGINT) END AS hi
FROM city_population
