-- uses: _race_lines
SELECT name, distance, file_modified, best_s, previous_s
FROM (SELECT *, min(best_s) OVER (PARTITION BY name, distance ORDER BY file_modified ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_s
      FROM (SELECT name, distance, file_modified, min(t) AS best_s
            FROM (SELECT name, distance, file_modified,
                    CASE WHEN len(tp) >= 3 AND regexp_full_match(tp[1], '[+-]?[0-9]+') AND regexp_full_match(tp[2], '[+-]?[0-9]+') AND regexp_full_match(tp[3], '[+-]?[0-9]+')
                         THEN TRY_CAST(CAST(tp[1] AS HUGEINT) * 3600 + CAST(tp[2] AS HUGEINT) * 60 + CAST(tp[3] AS HUGEINT) AS BIGINT) END AS t
                  FROM (SELECT *, string_split(time, ':') AS tp FROM _race_lines
                        WHERE key_valid AND regexp_matches(name, '[^\x00-\x20]') AND time <> '' AND category_raw <> ''))
            WHERE t IS NOT NULL
            GROUP BY name, distance, file_modified))
WHERE best_s < previous_s
