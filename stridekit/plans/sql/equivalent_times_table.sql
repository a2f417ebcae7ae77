-- uses: typed_results, _cohorts
SELECT category, prev_distance, prev_time_s, next_distance, 100.0 * slower / m1 AS pct, ts2[place] AS time_s
FROM (
  SELECT a.category, a.distance AS prev_distance, t.prev_time_s, b.distance AS next_distance, a.m AS m1,
         b.slowest_first AS ts2,
         len(list_filter(a.slowest_first, lambda x: x >= t.prev_time_s)) AS slower,
         CAST((CAST(b.m AS HUGEINT) * len(list_filter(a.slowest_first, lambda x: x >= t.prev_time_s))) // a.m AS BIGINT) AS place
  FROM _cohorts a
  JOIN _cohorts b ON b.category = a.category AND b.distance <> a.distance AND b.distance IN ('05', '10', '21', '42')
  CROSS JOIN LATERAL (SELECT DISTINCT unnest(a.slowest_first) AS prev_time_s) t
  WHERE a.distance IN ('05', '10', '21', '42'))
WHERE place >= 1
