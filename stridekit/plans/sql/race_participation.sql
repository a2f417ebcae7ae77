-- uses: typed_results
SELECT city, year, distance, count(*) AS participants
FROM typed_results
WHERE category_raw IS NOT NULL
  AND len(list_filter(string_split(category_raw, ' '),
    lambda w: w IN ('VETERAN','SENIOR','JUNIOR','MINIME','CADET','ESPOIR','CADETTE','BENJAMIN','HANDISPORT'))) > 0
GROUP BY city, year, distance
