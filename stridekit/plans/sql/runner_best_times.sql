-- uses: typed_results
SELECT name, distance, min(time_s) AS best_s, count(*) AS results, count(DISTINCT (city, year)) AS races
FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL
GROUP BY name, distance
