-- uses: typed_results
SELECT city, year, distance, count(*) AS finishers, count(DISTINCT name) AS runners,
  count(DISTINCT CASE WHEN club IS NOT NULL AND regexp_replace(club, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' THEN club END) AS clubs,
  min(time_s) AS best_s,
  CAST(list_sort(list(time_s))[CAST(ceil(count(*) / 2) AS BIGINT)] AS BIGINT) AS median_s,
  max(time_s) AS worst_s
FROM typed_results WHERE time_s IS NOT NULL
GROUP BY city, year, distance
