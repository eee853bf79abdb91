-- uses: cleaned_texts
SELECT line_id, cleaned, well_formed IS TRUE AS well_formed, excluded IS TRUE AS excluded, postcode_key
FROM pasted_postcodes LEFT JOIN cleaned_texts ON text = raw_text
