-- uses: merge_postcode_changes
WITH totals AS (
    SELECT count(old.postcode) AS old_rows, count(new.postcode) AS new_rows, MAP {
        'postcode': count(*) FILTER (old.postcode IS NULL OR new.postcode IS NULL),
        'eastings': count(*) FILTER (old.postcode = new.postcode AND old.eastings IS DISTINCT FROM new.eastings),
        'northings': count(*) FILTER (old.postcode = new.postcode AND old.northings IS DISTINCT FROM new.northings)
    } AS changed
    FROM (SELECT DISTINCT * FROM postcode_points) AS old FULL JOIN merge_postcode_changes AS new USING (postcode)
)
SELECT field_name,
       CASE WHEN field_name = 'last_change_id' THEN 'added' WHEN changed[field_name] IS NULL THEN 'removed'
            WHEN changed[field_name] > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       changed[field_name] AS values_changed, old_rows, new_rows
FROM (
    SELECT *, unnest(['postcode', 'positional_quality_indicator', 'eastings', 'northings', 'country_code',
                      'nhs_regional_ha_code', 'nhs_ha_code', 'admin_county_code', 'admin_district_code',
                      'admin_ward_code', 'last_change_id']) AS field_name
    FROM totals
)
