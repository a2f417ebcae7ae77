SELECT line, count(*) AS copies FROM result_lines GROUP BY line HAVING count(*) >= 2
