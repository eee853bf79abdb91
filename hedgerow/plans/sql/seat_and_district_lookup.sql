-- uses: smallest_codes
SELECT DISTINCT postcode, parl25, lad23 FROM postcode_points LEFT JOIN smallest_codes USING (eastings, northings)
