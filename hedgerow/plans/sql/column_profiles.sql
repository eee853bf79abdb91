-- The profile of the postcode table, apart from its hash.
-- uses: point_values
SELECT column_name,
       if(column_name IN ('positional_quality_indicator', 'eastings', 'northings'), 'number', 'string') AS field_type,
       count(*) AS row_count, count(*) - count(value_text) AS null_count, count(DISTINCT value_text) AS distinct_count,
       distinct_count = row_count AS is_unique,
       if(field_type = 'number', min(try_cast(value_text AS BIGINT))::VARCHAR, min(value_text)) AS example,
       CASE WHEN field_type = 'string' AND distinct_count <= 12
            THEN string_agg(DISTINCT value_text, '|' ORDER BY value_text) END AS enum_values
FROM point_values GROUP BY column_name
