-- uses: _race_lines
SELECT CAST(date_trunc('month', file_modified) AS DATE) AS month, count(*) FILTER (NOT late) AS lines, count(*) FILTER (late) AS late_lines
FROM (SELECT file_modified, coalesce(file_modified >= make_timestamp(2001 + CAST(year AS BIGINT), 1, 1, 0, 0, 0.0) + INTERVAL 30 DAY, false) AS late
      FROM _race_lines)
GROUP BY month
