-- uses: typed_results
SELECT category, distance, year, CAST(p AS INTEGER) AS p, slowest_first[place] AS time_s FROM (
  SELECT *, (m * p) // 100 AS place FROM (
    SELECT category, distance, year, list_reverse_sort(list(time_s)) AS slowest_first, count(*) AS m
    FROM typed_results
    WHERE rank_raw IS NOT NULL AND time_s IS NOT NULL AND category IS NOT NULL
    GROUP BY category, distance, year),
  (SELECT unnest([10, 20, 30, 40, 50, 60, 70, 80, 90]) AS p))
WHERE place >= 1
