-- uses: typed_results, race_participation_by_category
SELECT distance, category, CAST(position AS INTEGER) AS position, city, year, participants
FROM (
  SELECT distance, category, participants, city, year,
         dense_rank() OVER (PARTITION BY distance, category ORDER BY participants DESC) AS position,
         row_number() OVER (PARTITION BY distance, category, participants ORDER BY city, year) AS pick
  FROM race_participation_by_category)
WHERE pick = 1 AND position <= 10
