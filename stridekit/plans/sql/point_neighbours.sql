SELECT a.id, count(b.id) AS neighbours
FROM points a LEFT JOIN points b
  ON a.id <> b.id AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 0.001::DOUBLE * 0.001::DOUBLE
GROUP BY a.id
