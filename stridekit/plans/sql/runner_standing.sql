-- uses: typed_results, _cohorts
SELECT category, distance, slower, m AS total, 100.0 * slower / m AS pct FROM (
  SELECT category, distance, m, CAST(len(list_filter(slowest_first, lambda x: x >= 2700)) AS BIGINT) AS slower
  FROM _cohorts WHERE category = 'SENIOR' AND distance = '10')
