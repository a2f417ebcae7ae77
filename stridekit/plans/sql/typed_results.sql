SELECT f[1] AS city, f[2] AS year, f[3] AS distance,
  regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time,
  f[5] AS category_raw, f[6] AS rank_raw, f[7] AS name, f[8] AS club,
  CASE WHEN len(tp) >= 3
        AND regexp_full_match(tp[1], '[+-]?[0-9]+') AND regexp_full_match(tp[2], '[+-]?[0-9]+')
        AND regexp_full_match(tp[3], '[+-]?[0-9]+')
       THEN TRY_CAST(CAST(tp[1] AS HUGEINT) * 3600 + CAST(tp[2] AS HUGEINT) * 60 + CAST(tp[3] AS HUGEINT) AS BIGINT)
  END AS time_s,
  CASE WHEN regexp_full_match(f[3], '[0-9]{1,9}') THEN CAST(f[3] AS INTEGER) END AS distance_km,
  list_filter(string_split(upper(f[5]), ' '),
    lambda w: w IN ('VETERAN','SENIOR','JUNIOR','MINIME','CADET','ESPOIR','CADETTE','BENJAMIN','HANDISPORT'))[1] AS category
FROM (
  SELECT f, string_split(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':') AS tp
  FROM (SELECT string_split(regexp_replace(line, ';+$', ''), ';') AS f
        FROM result_lines WHERE regexp_replace(line, ';+$', '') <> '')
)
