-- uses: typed_results
SELECT name, distance, year, best_s, results,
  lag(year) OVER w AS prev_year,
  best_s - lag(best_s) OVER w AS change_s
FROM (SELECT name, distance, year, min(time_s) AS best_s, count(*) AS results
      FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL AND year IS NOT NULL
      GROUP BY name, distance, year)
WINDOW w AS (PARTITION BY name, distance ORDER BY encode(year))
