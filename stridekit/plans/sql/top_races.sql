-- uses: typed_results, race_participation
SELECT distance, CAST(position AS INTEGER) AS position, city, year, participants
FROM (
  SELECT distance, participants, city, year,
         dense_rank() OVER (PARTITION BY distance ORDER BY participants DESC) AS position,
         row_number() OVER (PARTITION BY distance, participants ORDER BY city, year) AS pick
  FROM race_participation)
WHERE pick = 1 AND position <= 10
