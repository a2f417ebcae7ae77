-- uses: _city_decades
SELECT lo || '..' || hi AS label, lo, hi, count(*) AS cities,
  CAST(CAST(sum(population) AS HUGEINT) // count(*) AS DOUBLE) AS avg,
  min(population) AS min, max(population) AS max
FROM _city_decades GROUP BY lo, hi
