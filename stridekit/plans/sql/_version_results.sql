-- uses: _race_lines
SELECT file_name, file_modified, city, year, distance, time, category_raw, rank_raw, name, club, count(*) AS copies
FROM _race_lines
WHERE key_valid AND name <> '' AND time <> '' AND category_raw <> ''
GROUP BY ALL
