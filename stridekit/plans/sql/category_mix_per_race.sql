-- uses: typed_results
SELECT city, year, distance, category, participants,
  participants / sum(participants) OVER (PARTITION BY city, year, distance) AS share
FROM (SELECT city, year, distance, category, count(*) AS participants
      FROM typed_results WHERE category IS NOT NULL GROUP BY ALL)
