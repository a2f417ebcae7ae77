-- uses: typed_results, _cohorts
SELECT category, distance, place, slowest_first[place] AS time_s FROM (
  SELECT category, distance, slowest_first, CAST((m * 3) // 4 AS BIGINT) AS place
  FROM _cohorts WHERE category = 'SENIOR' AND distance = '21')
WHERE place >= 1
