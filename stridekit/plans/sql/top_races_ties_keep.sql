-- uses: typed_results, race_participation
SELECT distance, CAST(position AS INTEGER) AS position, city, year, participants
FROM (SELECT *, dense_rank() OVER (PARTITION BY distance ORDER BY participants DESC) AS position
      FROM race_participation)
WHERE position <= 10
