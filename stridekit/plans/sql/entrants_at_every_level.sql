-- uses: typed_results
SELECT city, year, distance, count(*) AS participants, count(DISTINCT race) AS races, count(DISTINCT name) AS runners
FROM (SELECT CASE WHEN keep & 1 > 0 THEN city END AS city, CASE WHEN keep & 2 > 0 THEN year END AS year,
             CASE WHEN keep & 4 > 0 THEN distance END AS distance, city || ';' || year || ';' || distance AS race, name, keep
      FROM typed_results, range(8) t(keep)
      WHERE category_raw IS NOT NULL
        AND len(list_filter(string_split(category_raw, ' '),
          lambda w: w IN ('VETERAN','SENIOR','JUNIOR','MINIME','CADET','ESPOIR','CADETTE','BENJAMIN','HANDISPORT'))) > 0)
GROUP BY keep, city, year, distance
