-- uses: typed_results
SELECT distance, category, CAST(position AS INTEGER) AS position, time_s, name
FROM (
  SELECT distance, category, time_s, name,
         dense_rank() OVER (PARTITION BY distance, category ORDER BY time_s) AS position,
         row_number() OVER (PARTITION BY distance, category, time_s ORDER BY name) AS pick
  FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL AND category IS NOT NULL)
WHERE pick = 1 AND position <= 10
