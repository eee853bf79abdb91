-- uses: postcode_seat_history, cleaned_texts
WITH lines AS (
    SELECT *, row_number() OVER () AS line FROM pasted_postcodes LEFT JOIN cleaned_texts ON text = raw_text
), periods AS (
    SELECT cleaned, postcode, valid_from, valid_to, parl25 FROM postcode_seat_history JOIN cleaned_texts ON text = postcode
), paired AS (
    SELECT *, coalesce(valid_from <= pasted_at, true) AND coalesce(pasted_at < valid_to, true) AS holds
    FROM lines LEFT JOIN periods USING (cleaned)
)
SELECT line_id, list_id, line_no, pasted_at,
       CASE WHEN well_formed IS NOT TRUE THEN 'malformed' WHEN excluded THEN 'excluded'
            WHEN count(postcode) = 0 THEN 'unknown' WHEN NOT bool_or(holds) THEN 'not_live'
            WHEN count(parl25) FILTER (holds) = 0 THEN 'no_seat' ELSE 'converted' END AS status,
       min(parl25) FILTER (holds AND well_formed AND NOT excluded) AS parl25
FROM paired GROUP BY line, line_id, list_id, line_no, pasted_at, well_formed, excluded
