SELECT token,
  CASE WHEN n = 1 THEN '00:' || split_part(t3, ':', 1) || ':00'
       WHEN n = 2 THEN '00:' || t3
       WHEN n = 3 AND length(split_part(t3, ':', 1)) = 1 THEN '0' || t3
       ELSE t3 END AS time
FROM (
  SELECT token, t3, len(string_split(regexp_replace(t3, ':+$', ''), ':')) AS n
  FROM (
    SELECT token, replace(CASE WHEN length(t1) > 1 AND ends_with(t1, ':') THEN left(t1, length(t1) - 1) ELSE t1 END, '::', ':') AS t3
    FROM (
      SELECT DISTINCT token, regexp_replace(token, '[^0-9]', ':', 'g') AS t1
      FROM (SELECT regexp_replace(unnest(string_split(line, ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token FROM race_files)
      WHERE regexp_full_match(token, '[0-9]{1,2}([^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]?|[^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r]|[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r][0-9]{2}[^ \t\n\x0B\f\r][0-9]{2})'))))
