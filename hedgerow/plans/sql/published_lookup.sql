-- uses: seat_and_district_lookup, cleaned_texts
SELECT postcode, parl25 AS short_code FROM seat_and_district_lookup JOIN cleaned_texts ON text = postcode
WHERE NOT excluded
