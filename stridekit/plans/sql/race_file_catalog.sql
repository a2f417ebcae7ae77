-- uses: _race_lines
SELECT file_name, any_value(key_valid) AS valid, any_value(city) AS city, any_value(year) AS year,
  any_value(distance) AS distance, count(*) AS lines, max(file_modified) AS last_modified
FROM _race_lines GROUP BY file_name
