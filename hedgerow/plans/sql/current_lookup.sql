-- The published lookup as rebuilt after all changes.
-- uses: merge_postcode_changes, smallest_codes, cleaned_texts
SELECT postcode, parl25 AS short_code, last_change_id
FROM merge_postcode_changes JOIN cleaned_texts ON text = postcode LEFT JOIN smallest_codes USING (eastings, northings)
WHERE NOT excluded
