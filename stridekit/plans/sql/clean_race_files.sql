-- uses: _race_lines
SELECT city, year, distance, time, category_raw, rank_raw, name, club
FROM _race_lines
WHERE key_valid AND name <> '' AND time <> '' AND category_raw <> ''
