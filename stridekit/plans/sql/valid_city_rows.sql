SELECT f[1] AS country, f[2] AS city, CAST(f[5] AS BIGINT) AS population
FROM (SELECT string_split(line, ',') AS f FROM city_lines)
WHERE f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[5], '[+-]?[0-9]+')
  AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
