-- uses: weighted_rows
SELECT parl25, sum(weight) AS population, weighted_avg(eastings, weight) AS center_x,
       weighted_avg(northings, weight) AS center_y
FROM weighted_rows WHERE parl25 IS NOT NULL GROUP BY parl25
