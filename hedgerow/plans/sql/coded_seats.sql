-- The merged seat table, apart from what is measured on its geometry.
-- uses: list_entries
WITH delivered AS (
    SELECT 'England' AS nation, constituen AS given, region, electorate,
           lower(replace(designatio, ' Constituency', '')) AS stated_type
    FROM review_england
    UNION ALL BY NAME
    SELECT 'Scotland' AS nation, name AS given, electors AS electorate,
           replace(lower(designatio), 'burgh', 'borough') AS stated_type
    FROM review_scotland
    UNION ALL BY NAME
    SELECT 'Wales' AS nation, official_n AS given, alternativ AS name_cy, electors AS electorate FROM review_wales
    UNION ALL BY NAME
    SELECT 'Northern Ireland' AS nation, constituen AS given, electorate FROM review_ni
), named AS (
    SELECT delivered.*, if(entry_id IS NULL, given, entry_value) AS name
    FROM delivered LEFT JOIN list_entries ON list_name = 'correction' AND nation = 'Wales' AND seat_name = given
)
SELECT lower('org.example.cons.UKPARL.2025.' || three.entry_value) AS full_code,
       'UKPARL.2025.' || three.entry_value AS short_code, name, name_cy,
       if(fixed.entry_id IS NULL, gss.entry_value, fixed.entry_value) AS gss_code, three.entry_value AS three_code,
       nation, if(nation = 'England', region, nation) AS region,
       CASE WHEN nation IN ('England', 'Scotland') THEN stated_type
            WHEN given IN (SELECT seat_name FROM list_entries WHERE list_name = 'borough') THEN 'borough'
            ELSE 'county' END AS con_type,
       electorate
FROM named
LEFT JOIN list_entries AS three ON three.list_name = 'three' AND three.seat_name = name
LEFT JOIN list_entries AS gss ON gss.list_name = 'gss' AND gss.seat_name = name
LEFT JOIN list_entries AS fixed ON fixed.list_name = 'gss_override' AND fixed.seat_name = name
