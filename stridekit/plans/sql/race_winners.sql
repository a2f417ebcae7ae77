-- uses: typed_results
SELECT DISTINCT t.city, t.year, t.distance, t.category, t.time_s, t.name
FROM typed_results t
JOIN (SELECT city, year, distance, category, min(time_s) AS best
      FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL AND category IS NOT NULL
      GROUP BY ALL) b
  ON t.city = b.city AND t.year = b.year AND t.distance = b.distance AND t.category = b.category AND t.time_s = b.best
WHERE t.name IS NOT NULL
