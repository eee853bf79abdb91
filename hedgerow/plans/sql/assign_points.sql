-- uses: containment
SELECT postcode, area_code AS parl25
FROM postcode_points LEFT JOIN (FROM containment WHERE layer = 'PARL25') USING (eastings, northings)
