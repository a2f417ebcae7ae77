SELECT r, inside, total, inside / total AS share FROM (
  SELECT r.r, count(*) FILTER (WHERE p.x * p.x + p.y * p.y <= r.r * r.r) AS inside, count(*) AS total
  FROM points p, (SELECT CAST(i AS DOUBLE) / 10 AS r FROM range(1, 16) t(i)) r
  GROUP BY r.r)
