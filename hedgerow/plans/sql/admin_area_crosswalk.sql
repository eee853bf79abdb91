-- uses: weighted_rows
WITH shared AS (
    SELECT left_layer, 'PARL25' AS right_layer, left_code, parl25 AS right_code, sum(weight) AS overlap_pop
    FROM (SELECT DISTINCT postcode, admin_district_code, admin_ward_code FROM postcode_points)
    UNPIVOT (left_code FOR left_layer IN (admin_district_code, admin_ward_code))
    JOIN weighted_rows USING (postcode) WHERE left_code != '' GROUP BY ALL
)
SELECT * EXCLUDE (overlap_pop), overlap_pop / sum(overlap_pop) OVER per_area AS percentage_overlap_pop, overlap_pop,
       sum(overlap_pop) OVER per_area AS original_pop
FROM shared WINDOW per_area AS (PARTITION BY left_layer, left_code)
