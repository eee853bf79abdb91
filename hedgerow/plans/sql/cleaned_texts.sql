-- Every postcode text in use, cleaned, tested and read as a base-36 number.
SELECT text, upper(regexp_replace(replace(text, 'ß', 'ss'), '[\t-\r\x{85}\p{Z}\x{FEFF}]', '', 'g')) AS cleaned,
       regexp_full_match(cleaned, '([A-Z][0-9]|[A-Z][0-9][0-9]|[A-Z][0-9][A-Z]|[A-Z][A-Z][0-9]'
                                  || '|[A-Z][A-Z][0-9][0-9]|[A-Z][A-Z][0-9][A-Z])[0-9][A-Z][A-Z]') AS well_formed,
       starts_with(cleaned, 'BT') AS excluded,
       CASE WHEN well_formed AND NOT excluded THEN list_reduce(
           list_transform(string_split(cleaned, ''), lambda c: instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', c) - 1),
           lambda so_far, digit: so_far * 36 + digit
       ) END AS postcode_key
FROM (
    SELECT raw_text AS text FROM pasted_postcodes
    UNION SELECT postcode FROM postcode_points
    UNION SELECT postcode FROM postcode_changes
)
