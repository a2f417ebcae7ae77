-- uses: typed_results, _cohorts
SELECT request_id, 100.0 * slower / m1 AS pct, c AS category, d2 AS distance, ts2[place] AS time_s
FROM (
  SELECT q.request_id, q.c, q.d2, a.m AS m1, b.slowest_first AS ts2,
         len(list_filter(a.slowest_first, lambda x: x >= q.t)) AS slower,
         CAST((CAST(b.m AS HUGEINT) * len(list_filter(a.slowest_first, lambda x: x >= q.t))) // a.m AS BIGINT) AS place
  FROM (
    SELECT request_id, upper(category) AS c, prev_distance AS d1, next_distance AS d2,
      CASE WHEN len(tp) >= 3 AND regexp_full_match(tp[1], '[+-]?[0-9]+') AND regexp_full_match(tp[2], '[+-]?[0-9]+')
                AND regexp_full_match(tp[3], '[+-]?[0-9]+')
           THEN TRY_CAST(CAST(tp[1] AS HUGEINT) * 3600 + CAST(tp[2] AS HUGEINT) * 60 + CAST(tp[3] AS HUGEINT) AS BIGINT) END AS t
    FROM (SELECT *, string_split(regexp_replace(prev_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':') AS tp
          FROM prediction_requests
          WHERE category <> '' AND prev_distance <> '' AND prev_time <> '' AND next_distance <> '')) q
  JOIN _cohorts a ON a.category = q.c AND a.distance = q.d1
  JOIN _cohorts b ON b.category = q.c AND b.distance = q.d2
  WHERE q.t IS NOT NULL)
WHERE place >= 1
