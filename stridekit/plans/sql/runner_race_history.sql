-- uses: typed_results
SELECT name, count(*) AS results, count(DISTINCT (city, year, distance)) AS races,
  count(DISTINCT distance) AS distances, min(year) AS first_year, max(year) AS last_year
FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL
GROUP BY name
