-- uses: typed_results, speed_histogram
SELECT CAST(row_number() OVER (ORDER BY encode(k), sub) AS INTEGER) AS line_no, line
FROM (
  SELECT category || ';' || distance || ';' || band AS k, 1 AS sub,
         '(' || category || ', ' || distance || ', ' || band || ') : ' || participants AS line
  FROM speed_histogram
  UNION ALL
  SELECT category || ';' || distance || ';' || band, 0, ' '
  FROM speed_histogram WHERE starts_with(band, '0..'))
