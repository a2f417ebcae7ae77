-- uses: typed_results
SELECT city, year, distance, category, name, time_s,
  100.0 * count(*) OVER (PARTITION BY category, distance ORDER BY time_s DESC
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / count(*) OVER (PARTITION BY category, distance) AS pct
FROM typed_results
WHERE rank_raw IS NOT NULL AND time_s IS NOT NULL AND category IS NOT NULL
