-- uses: typed_results
SELECT city, count(DISTINCT (year, distance)) AS races, min(year) AS first_year, max(year) AS last_year,
  list_sort(list(DISTINCT distance)) AS distances
FROM typed_results WHERE city IS NOT NULL AND year IS NOT NULL AND distance IS NOT NULL
GROUP BY city
