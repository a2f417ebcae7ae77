-- uses: typed_results
SELECT distance, CAST(position AS INTEGER) AS position, time_s, name
FROM (SELECT distance, time_s, name,
        row_number() OVER (PARTITION BY distance ORDER BY time_s, name) AS position
      FROM typed_results WHERE name IS NOT NULL AND time_s IS NOT NULL)
WHERE position <= 10
