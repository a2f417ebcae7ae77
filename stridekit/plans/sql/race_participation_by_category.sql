-- uses: typed_results
SELECT city, year, distance, category, count(*) AS participants
FROM (SELECT *, list_filter(string_split(category_raw, ' '),
        lambda w: w IN ('VETERAN','SENIOR','JUNIOR','MINIME','CADET','ESPOIR','CADETTE','BENJAMIN','HANDISPORT'))[1] AS category
      FROM typed_results WHERE category_raw IS NOT NULL) t
WHERE t.category IS NOT NULL
GROUP BY city, year, distance, t.category
