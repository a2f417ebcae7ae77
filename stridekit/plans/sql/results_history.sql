-- uses: _race_lines, _versions, _version_results
SELECT file_name, city, year, distance, time, category_raw, rank_raw, name, club, copies, f.file_modified AS valid_from,
  (SELECT min(v.file_modified) FROM _versions v
   WHERE v.file_name = f.file_name AND v.file_modified > f.file_modified
     AND NOT EXISTS (SELECT 1 FROM _version_results s
       WHERE s.file_modified = v.file_modified AND (s.file_name, s.city, s.year, s.distance, s.time, s.category_raw, s.rank_raw, s.name, s.club, s.copies)
         = (f.file_name, f.city, f.year, f.distance, f.time, f.category_raw, f.rank_raw, f.name, f.club, f.copies))) AS valid_to
FROM (SELECT r.*, v.before FROM _version_results r JOIN _versions v USING (file_name, file_modified)) f
WHERE NOT EXISTS (SELECT 1 FROM _version_results s
  WHERE s.file_modified = f.before AND (s.file_name, s.city, s.year, s.distance, s.time, s.category_raw, s.rank_raw, s.name, s.club, s.copies)
    = (f.file_name, f.city, f.year, f.distance, f.time, f.category_raw, f.rank_raw, f.name, f.club, f.copies))
