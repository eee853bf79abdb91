-- Every pasted line with its cleaned text, and the folder and area of its range.
-- uses: cleaned_texts, decode_range_index
WITH ranges AS (
    FROM decode_range_index QUALIFY row_number() OVER (PARTITION BY range_start ORDER BY folder DESC, pos DESC) = 1
), answers AS (
    SELECT text, folder, area_id FROM cleaned_texts ASOF JOIN ranges ON postcode_key >= range_start
)
SELECT * FROM pasted_postcodes LEFT JOIN cleaned_texts ON text = raw_text LEFT JOIN answers USING (text)
