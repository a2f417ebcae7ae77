-- uses: typed_results, race_participation
SELECT city, distance, year, participants,
  lag(year) OVER w AS prev_year,
  participants - lag(participants) OVER w AS change
FROM race_participation
WINDOW w AS (PARTITION BY city, distance ORDER BY encode(year))
