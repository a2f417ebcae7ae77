-- uses: typed_results
SELECT club, count(*) AS entries
FROM typed_results
WHERE club IS NOT NULL AND regexp_replace(club, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
GROUP BY club
