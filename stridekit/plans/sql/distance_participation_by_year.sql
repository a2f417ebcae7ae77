-- uses: typed_results, race_participation
SELECT year, distance, count(*) AS races, CAST(sum(participants) AS BIGINT) AS participants, max(participants) AS largest
FROM race_participation GROUP BY year, distance
