SELECT file_name, file_modified, line, key_valid,
  CASE WHEN key_valid THEN substr(stem, 3, length(stem) - 4) END AS city,
  CASE WHEN key_valid THEN left(stem, 2) END AS year,
  CASE WHEN key_valid THEN right(stem, 2) END AS distance,
  rank_raw, name, category_raw,
  coalesce(CASE WHEN n1 = 1 THEN '00:' || split_part(t3, ':', 1) || ':00'
                WHEN n1 = 2 THEN '00:' || t3
                WHEN n1 = 3 AND length(split_part(t3, ':', 1)) = 1 THEN '0' || t3
                ELSE t3 END, '') AS time,
  club,
  coalesce(CASE WHEN n2 = 1 THEN '00:' || split_part(u3, ':', 1) || ':00'
                WHEN n2 = 2 THEN '00:' || u3
                WHEN n2 = 3 AND length(split_part(u3, ':', 1)) = 1 THEN '0' || u3
                ELSE u3 END, '') AS time_short,
  club_short
FROM (
  SELECT *, len(string_split(regexp_replace(t3, ':+$', ''), ':')) AS n1,
            len(string_split(regexp_replace(u3, ':+$', ''), ':')) AS n2
  FROM (
    SELECT *,
      replace(CASE WHEN length(t1) > 1 AND ends_with(t1, ':') THEN left(t1, length(t1) - 1) ELSE t1 END, '::', ':') AS t3,
      replace(CASE WHEN length(u1) > 1 AND ends_with(u1, ':') THEN left(u1, length(u1) - 1) ELSE u1 END, '::', ':') AS u3
    FROM (
      SELECT *,
        regexp_replace(times[-1], '[^0-9]', ':', 'g') AS t1,
        regexp_replace(times_short[-1], '[^0-9]', ':', 'g') AS u1,
        coalesce(upper(cats[-1]), '') AS category_raw,
        coalesce(upper(clubs[-1]), '') AS club,
        coalesce(upper(clubs_short[-1]), '') AS club_short
      FROM (
        SELECT *,
          list_filter(rest, lambda x: regexp_matches(upper(x), 'VETERAN|SENIOR|JUNIOR|MINIME|CADET|ESPOIR|CADETTE|BENJAMIN|HANDISPORT')) AS cats,
          list_filter(rest, lambda x: NOT regexp_matches(upper(x), 'VETERAN|SENIOR|JUNIOR|MINIME|CADET|ESPOIR|CADETTE|BENJAMIN|HANDISPORT')
            AND regexp_full_match(x, '[0-9]{1,2}([^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]?|[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]|[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2})')) AS times,
          list_filter(rest, lambda x: NOT regexp_matches(upper(x), 'VETERAN|SENIOR|JUNIOR|MINIME|CADET|ESPOIR|CADETTE|BENJAMIN|HANDISPORT')
            AND NOT regexp_full_match(x, '[0-9]{1,2}([^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]?|[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]|[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2})')) AS clubs,
          list_filter(rest, lambda x: NOT regexp_matches(upper(x), 'VETERAN|SENIOR|JUNIOR|MINIME|CADET|ESPOIR|CADETTE|BENJAMIN|HANDISPORT')
            AND (regexp_full_match(x, '[0-9]{1,2}([^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]?|[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]|[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2})')
                 OR regexp_full_match(x, '[0-9]{2}([^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]?|[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r])'))) AS times_short,
          list_filter(rest, lambda x: NOT regexp_matches(upper(x), 'VETERAN|SENIOR|JUNIOR|MINIME|CADET|ESPOIR|CADETTE|BENJAMIN|HANDISPORT')
            AND NOT regexp_full_match(x, '[0-9]{1,2}([^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]?|[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]|[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2})')
            AND NOT regexp_full_match(x, '[0-9]{2}([^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]?|[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r])')) AS clubs_short
        FROM (
          SELECT *,
            coalesce(f[1], '') AS rank_raw,
            CASE WHEN len(f) <= 1 THEN ''
                 WHEN regexp_matches(f[2], ' [^ ]') THEN upper(f[2])
                 ELSE upper(f[2]) || ' ' || upper(coalesce(f[3], '')) END AS name,
            list_transform(
              list_filter(CASE WHEN len(f) <= 1 THEN []::VARCHAR[]
                               WHEN regexp_matches(f[2], ' [^ ]') THEN f[3:]
                               ELSE f[4:] END, lambda x: x <> ''),
              lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS rest
          FROM (
            SELECT file_name, file_modified, line,
              regexp_replace(file_name, '\.csv$', '') AS stem,
              regexp_full_match(regexp_replace(file_name, '\.csv$', ''), '[0-9]{2}[^ \t\n\x0B\f\r]{2,30}([0-9]{2})?') AS key_valid,
              string_split(regexp_replace(line, ';+$', ''), ';') AS f
            FROM race_files))))))
