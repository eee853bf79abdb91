SELECT postcode, eastings, northings, change_id AS last_change_id
FROM (FROM postcode_changes UNION ALL BY NAME FROM postcode_points)
QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY effective_at DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'end'
