-- uses: smallest_codes
WITH states AS (
    SELECT postcode, effective_at, if(change_type = 'end', 'ended', 'in ' || coalesce(parl25, '')) AS state, parl25
    FROM (FROM postcode_changes UNION ALL BY NAME FROM postcode_points)
    LEFT JOIN smallest_codes USING (eastings, northings)
    QUALIFY row_number() OVER (PARTITION BY postcode, effective_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY postcode ORDER BY effective_at NULLS FIRST)
)
SELECT postcode, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY postcode ORDER BY effective_at NULLS FIRST) AS valid_to, parl25
FROM turns QUALIFY state != 'ended'
