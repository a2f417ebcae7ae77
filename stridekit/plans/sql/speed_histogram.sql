-- uses: typed_results
SELECT category, distance, band, count(*) AS participants
FROM (
  SELECT category, distance,
    CASE WHEN time_s > l5 * 60 THEN l5 || '..+'
         WHEN time_s > l10 * 60 THEN l10 || '..' || l5
         WHEN time_s > l15 * 60 THEN l15 || '..' || l10
         WHEN time_s > l20 * 60 THEN l20 || '..' || l15
         WHEN time_s < l20 * 60 THEN '0..' || l20 END AS band
  FROM (SELECT category, distance, time_s,
          (CAST(distance_km AS BIGINT) // 5) * 60 AS l5, (CAST(distance_km AS BIGINT) // 10) * 60 AS l10,
          (CAST(distance_km AS BIGINT) // 15) * 60 AS l15, (CAST(distance_km AS BIGINT) // 20) * 60 AS l20
        FROM typed_results
        WHERE category IS NOT NULL AND distance_km IS NOT NULL AND time_s IS NOT NULL))
WHERE band IS NOT NULL
GROUP BY category, distance, band
