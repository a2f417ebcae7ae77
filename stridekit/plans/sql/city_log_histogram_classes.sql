-- uses: _city_decades
SELECT c_lo || '..' || c_hi AS label, c_lo AS lo, c_hi AS hi, count(*) AS cities, avg(population) AS avg,
  min(population) AS min, max(population) AS max
FROM (
  SELECT population,
    CASE WHEN population = 0 THEN 0 ELSE CAST(lo + (9 * CAST(lo AS HUGEINT) * i) // 3 AS BIGINT) END AS c_lo,
    CASE WHEN population = 0 THEN 0 ELSE CAST(lo + (9 * CAST(lo AS HUGEINT) * (i + 1)) // 3 AS BIGINT) END AS c_hi
  FROM (SELECT population, lo,
          CASE WHEN population = 0 THEN 0 ELSE ((CAST(population AS HUGEINT) - lo + 1) * 3 - 1) // (9 * CAST(lo AS HUGEINT)) END AS i
        FROM _city_decades))
GROUP BY c_lo, c_hi
