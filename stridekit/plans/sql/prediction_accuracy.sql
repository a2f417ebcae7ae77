-- uses: typed_results, _cohorts
SELECT category, prev_distance, next_distance, count(*) AS compared,
  quantile_disc(error, 0.5) AS median_error_s, quantile_disc(abs(error), 0.5) AS median_abs_error_s
FROM (
  SELECT category, prev_distance, next_distance, slowest_first[place] - real_s AS error
  FROM (
    SELECT p.category, p.distance AS prev_distance, q.distance AS next_distance, q.t AS real_s, b.slowest_first,
      CAST((CAST(b.m AS HUGEINT) * len(list_filter(a.slowest_first, lambda x: x >= p.t))) // a.m AS BIGINT) AS place
    FROM (SELECT name, category, year, distance, min(time_s) AS t FROM typed_results
          WHERE rank_raw IS NOT NULL AND category IS NOT NULL AND time_s IS NOT NULL AND regexp_matches(name, '[^\x00-\x20]')
          GROUP BY ALL) p
    JOIN (SELECT name, category, year, distance, min(time_s) AS t FROM typed_results
          WHERE rank_raw IS NOT NULL AND category IS NOT NULL AND time_s IS NOT NULL AND regexp_matches(name, '[^\x00-\x20]')
          GROUP BY ALL) q
      ON p.name = q.name AND p.category = q.category AND p.year = q.year AND p.distance <> q.distance
    JOIN _cohorts a ON a.category = p.category AND a.distance = p.distance
    JOIN _cohorts b ON b.category = p.category AND b.distance = q.distance)
  WHERE place >= 1)
GROUP BY category, prev_distance, next_distance
