-- uses: typed_results, club_activity
SELECT CAST(position AS INTEGER) AS position, club, entries
FROM (SELECT club, entries, dense_rank() OVER (ORDER BY entries DESC) AS position FROM club_activity)
WHERE position <= 10
