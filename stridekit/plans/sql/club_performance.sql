-- uses: typed_results
SELECT club, distance, count(*) AS entries, count(DISTINCT name) AS runners,
       min(time_s) AS best_s, avg(time_s) AS mean_s
FROM typed_results
WHERE club IS NOT NULL AND regexp_replace(club, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
  AND time_s IS NOT NULL
GROUP BY club, distance
