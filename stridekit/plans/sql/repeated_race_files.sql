SELECT file_name, original, group_size, lines FROM (
  SELECT file_name, lines,
    min(file_name) OVER (PARTITION BY content) AS original,
    count(*) OVER (PARTITION BY content) AS group_size
  FROM (SELECT file_name, count(*) AS lines, string_agg(line, chr(10) ORDER BY line) AS content
        FROM race_files GROUP BY file_name))
WHERE group_size >= 2
