-- uses: ground_measures
SELECT area_code AS postcode, 10 AS positional_quality_indicator,
       trunc(round(x, 7))::BIGINT AS eastings, trunc(round(y, 7))::BIGINT AS northings,
       '' AS country_code, '' AS nhs_regional_ha_code, '' AS nhs_ha_code,
       '' AS admin_county_code, '' AS admin_district_code, '' AS admin_ward_code
FROM ground_measures WHERE layer = 'DZ21'
