-- uses: typed_results, _cohorts
SELECT distance, category, CAST(p AS INTEGER) AS p, slowest_first[place] AS time_s FROM (
  SELECT distance, category, p, slowest_first, (m * p) // 100 AS place
  FROM _cohorts, (SELECT unnest([10, 20, 30, 40, 50, 60, 70, 80, 90]) AS p))
WHERE place >= 1
