-- uses: typed_results
SELECT category, distance, list_reverse_sort(list(time_s)) AS slowest_first, count(*) AS m
FROM typed_results
WHERE rank_raw IS NOT NULL AND time_s IS NOT NULL AND category IS NOT NULL
GROUP BY category, distance
