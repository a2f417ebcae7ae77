-- uses: _race_lines
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE key_valid AND name <> '' AND time <> '' AND category_raw <> '') AS kept,
  count(*) FILTER (WHERE NOT (key_valid AND name <> '' AND time <> '' AND category_raw <> '')) AS rejected
FROM _race_lines GROUP BY file_name
