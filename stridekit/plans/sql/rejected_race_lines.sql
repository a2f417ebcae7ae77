-- uses: _race_lines
SELECT file_name, line, reason FROM (
  SELECT file_name, line,
    CASE WHEN NOT key_valid THEN 'bad_file_name' WHEN name = '' THEN 'no_name'
         WHEN time = '' THEN 'no_time' WHEN category_raw = '' THEN 'no_category' END AS reason
  FROM _race_lines)
WHERE reason IS NOT NULL
