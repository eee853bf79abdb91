-- uses: weighted_rows
SELECT layer, codes[layer] AS area_code, sum(weight) AS population, count(DISTINCT postcode) AS postcode_count,
       count(DISTINCT lsoa11) AS small_area_count
FROM (SELECT *, unnest(['LAD23', 'PARL10', 'PARL25']) AS layer FROM weighted_rows)
WHERE area_code IS NOT NULL GROUP BY ALL
