-- uses: weighted_rows, usable_population, ground_measures, located_points
SELECT lsoa11,
       CASE WHEN lsoa11 NOT IN (SELECT area_code FROM ground_measures WHERE layer = 'LSOA11') THEN 'no_boundary'
            WHEN pop IS NULL THEN 'no_population'
            WHEN lsoa11 NOT IN (SELECT lsoa11 FROM located_points WHERE lsoa11 IS NOT NULL) THEN 'no_postcodes'
            WHEN pop = 0 THEN 'zero_filled' ELSE 'spread' END AS status,
       pop, coalesce(spread, 0) AS spread_pop, coalesce(seated, 0) AS seated_pop
FROM (SELECT area_code AS lsoa11 FROM boundaries WHERE layer = 'LSOA11' UNION SELECT lsoa11 FROM usable_population)
LEFT JOIN usable_population USING (lsoa11)
LEFT JOIN (
    SELECT lsoa11, sum(weight) AS spread, sum(weight) FILTER (parl25 IS NOT NULL) AS seated
    FROM weighted_rows GROUP BY lsoa11
) USING (lsoa11)
