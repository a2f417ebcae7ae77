-- uses: _race_lines
SELECT distance, CAST(position AS INTEGER) AS position, city, year, participants
FROM (
  SELECT distance, participants, city, year,
         dense_rank() OVER (PARTITION BY distance ORDER BY participants DESC) AS position,
         row_number() OVER (PARTITION BY distance, participants ORDER BY city, year) AS pick
  FROM (SELECT city, year, distance, count(*) AS participants
        FROM _race_lines
        WHERE key_valid AND name <> '' AND time <> '' AND category_raw <> ''
          AND len(list_filter(string_split(category_raw, ' '),
            lambda w: w IN ('VETERAN','SENIOR','JUNIOR','MINIME','CADET','ESPOIR','CADETTE','BENJAMIN','HANDISPORT'))) > 0
        GROUP BY city, year, distance))
WHERE pick = 1 AND position <= 3
