-- uses: _race_lines
SELECT file_name, line, rank_raw, name, category_raw, time, club FROM _race_lines
