-- uses: _race_lines
SELECT city, year, distance, count(*) AS ranked, count(*) FILTER (least_behind < t) AS misplaced
FROM (SELECT *, min(t) OVER (PARTITION BY city, year, distance ORDER BY rank DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS least_behind
      FROM (SELECT city, year, distance, CAST(trim(rank_raw, E' \t\r\n') AS INTEGER) AS rank,
              TRY_CAST(CAST(tp[1] AS HUGEINT) * 3600 + CAST(tp[2] AS HUGEINT) * 60 + CAST(tp[3] AS HUGEINT) AS BIGINT) AS t
            FROM (SELECT *, string_split(time, ':') AS tp FROM _race_lines
                  WHERE key_valid AND name <> '' AND time <> '' AND category_raw <> '')
            WHERE regexp_full_match(rank_raw, '[\x00-\x20]*[0-9]{1,9}[\x00-\x20]*') AND len(tp) >= 3
              AND regexp_full_match(tp[1], '[+-]?[0-9]+') AND regexp_full_match(tp[2], '[+-]?[0-9]+') AND regexp_full_match(tp[3], '[+-]?[0-9]+')))
GROUP BY city, year, distance
