-- uses: typed_results
SELECT distance, CAST(position AS INTEGER) AS position, time_s, name, category
FROM (
  SELECT distance, time_s, name, category,
         dense_rank() OVER (PARTITION BY distance ORDER BY time_s) AS position,
         row_number() OVER (PARTITION BY distance, time_s ORDER BY name, category NULLS FIRST) AS pick
  FROM (SELECT distance, time_s, name,
          CASE WHEN category_raw IS NULL THEN NULL
               WHEN strpos(upper(category_raw), ' ') > 0
               THEN regexp_replace(substr(upper(category_raw), strpos(upper(category_raw), ' ') + 1),
                                   '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               ELSE '' END AS category
        FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL))
WHERE pick = 1 AND position <= 10
