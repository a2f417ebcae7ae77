-- uses: _versions
SELECT file_name, file_modified, min(file_modified) OVER w AS delivery_start, max(file_modified) OVER w AS delivery_end,
  count(*) OVER w AS versions, lines
FROM (SELECT *, sum(opens) OVER (ORDER BY file_modified RANGE UNBOUNDED PRECEDING) AS delivery
      FROM (SELECT *, CAST(coalesce(file_modified - lag(file_modified) OVER (ORDER BY file_modified) >= INTERVAL 6 HOUR, true) AS INTEGER) AS opens
            FROM _versions))
WINDOW w AS (PARTITION BY delivery)
