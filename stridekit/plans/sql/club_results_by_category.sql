-- uses: typed_results
SELECT club, category, count(*) AS entries, count(DISTINCT name) AS runners, min(time_s) AS best_s
FROM typed_results
WHERE club IS NOT NULL AND regexp_replace(club, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
  AND category IS NOT NULL AND time_s IS NOT NULL
GROUP BY club, category
