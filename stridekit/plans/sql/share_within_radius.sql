SELECT inside, total, inside / total AS share, 4.0 * (inside / total) AS area FROM (
  SELECT count(*) FILTER (WHERE x * x + y * y <= CAST(1.0 AS DOUBLE) * CAST(1.0 AS DOUBLE)) AS inside,
         count(*) AS total
  FROM points)
