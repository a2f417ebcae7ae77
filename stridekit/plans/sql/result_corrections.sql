-- uses: _race_lines, _versions, _version_results
SELECT file_name, v.file_modified, city, year, distance, time, category_raw, rank_raw, name, club,
  CAST(sum(CASE WHEN r.file_modified = v.file_modified THEN copies ELSE -copies END) AS BIGINT) AS change
FROM _versions v JOIN _version_results r USING (file_name)
WHERE v.before IS NOT NULL AND r.file_modified IN (v.file_modified, v.before)
GROUP BY ALL HAVING change <> 0
