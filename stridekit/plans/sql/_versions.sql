SELECT file_name, file_modified, count(*) AS lines,
  lag(file_modified) OVER (PARTITION BY file_name ORDER BY file_modified) AS before,
  lead(file_modified) OVER (PARTITION BY file_name ORDER BY file_modified) AS after
FROM race_files GROUP BY file_name, file_modified
