-- uses: typed_results
SELECT distance, CAST(position AS INTEGER) AS position, time_s, name
FROM (
  SELECT distance, time_s, name,
         dense_rank() OVER (PARTITION BY distance ORDER BY time_s) AS position,
         row_number() OVER (PARTITION BY distance, time_s ORDER BY name) AS pick
  FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL)
WHERE pick = 1 AND position <= 10
