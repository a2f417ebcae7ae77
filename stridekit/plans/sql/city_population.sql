-- uses: valid_city_rows
SELECT country, city, greatest(max(population), 0) AS population
FROM valid_city_rows GROUP BY country, city
