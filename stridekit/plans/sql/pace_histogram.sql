-- uses: typed_results
SELECT distance, CAST(30 * floor(time_s / distance_km / 30) AS BIGINT) AS band_start, count(*) AS results
FROM typed_results
WHERE time_s IS NOT NULL AND distance_km IS NOT NULL AND distance_km > 0
GROUP BY distance, band_start
