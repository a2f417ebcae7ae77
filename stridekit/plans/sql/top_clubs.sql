-- uses: typed_results, club_activity
SELECT CAST(position AS INTEGER) AS position, club, entries
FROM (SELECT club, entries,
        dense_rank() OVER (ORDER BY entries DESC) AS position,
        row_number() OVER (PARTITION BY entries ORDER BY club) AS pick
      FROM club_activity)
WHERE pick = 1 AND position <= 10
