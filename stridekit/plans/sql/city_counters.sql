-- uses: valid_city_rows, city_population
SELECT (SELECT count(*) FROM valid_city_rows) AS nb_cities,
       (SELECT count(*) FROM city_population) AS nb_pop,
       (SELECT CAST(coalesce(sum(population), 0) AS BIGINT) FROM city_population) AS total_pop
