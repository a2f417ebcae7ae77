-- uses: typed_results, _cohorts
SELECT 100.0 * slower / a_m AS pct, 'SENIOR' AS category, '21' AS distance, b.slowest_first[place] AS time_s
FROM (SELECT a.m AS a_m, len(list_filter(a.slowest_first, lambda x: x >= 2700)) AS slower,
             CAST((CAST(b.m AS HUGEINT) * len(list_filter(a.slowest_first, lambda x: x >= 2700))) // a.m AS BIGINT) AS place,
             b.slowest_first
      FROM _cohorts a, _cohorts b
      WHERE a.category = 'SENIOR' AND a.distance = '10' AND b.category = 'SENIOR' AND b.distance = '21') b
WHERE place >= 1
