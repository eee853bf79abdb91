-- uses: all_points, containment
SELECT postcode, eastings, northings, a.area_code AS lsoa11, b.area_code AS lad23, c.area_code AS parl10,
       d.area_code AS parl25
FROM all_points
LEFT JOIN (FROM containment WHERE layer = 'LSOA11') AS a USING (eastings, northings)
LEFT JOIN (FROM containment WHERE layer = 'LAD23') AS b USING (eastings, northings)
LEFT JOIN (FROM containment WHERE layer = 'PARL10') AS c USING (eastings, northings)
LEFT JOIN (FROM containment WHERE layer = 'PARL25') AS d USING (eastings, northings)
