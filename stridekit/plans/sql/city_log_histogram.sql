-- uses: _city_decades
SELECT lo || '..' || hi AS label, lo, hi, count(*) AS cities FROM _city_decades GROUP BY lo, hi
