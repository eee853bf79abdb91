-- uses: point_values
SELECT column_name, value_text, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS value_rank
FROM point_values
WHERE value_text IS NOT NULL AND column_name IN (
    'positional_quality_indicator', 'country_code', 'admin_county_code', 'admin_district_code', 'admin_ward_code'
)
GROUP BY column_name, value_text
