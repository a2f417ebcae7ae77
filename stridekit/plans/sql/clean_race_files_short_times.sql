-- uses: _race_lines
SELECT city, year, distance, time_short AS time, category_raw, rank_raw, name, club_short AS club
FROM _race_lines
WHERE key_valid AND name <> '' AND time_short <> '' AND category_raw <> ''
