-- uses: valid_city_rows, city_population
SELECT country, count(*) AS cities, CAST(sum(population) AS BIGINT) AS total, max(population) AS largest
FROM city_population GROUP BY country
