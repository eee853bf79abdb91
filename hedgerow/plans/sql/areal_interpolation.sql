-- uses: area_overlap, population_overlap, usable_population
SELECT area_code AS parl25, coalesce(land.people, 0) AS pop_by_area, coalesce(points.people, 0) AS pop_by_postcode,
       pop_by_area / nullif(pop_by_postcode, 0) AS ratio
FROM boundaries
LEFT JOIN (
    SELECT right_code AS area_code, sum(pop * percentage_overlap_area) AS people
    FROM area_overlap JOIN usable_population ON left_code = lsoa11 WHERE left_layer = 'LSOA11' GROUP BY ALL
) AS land USING (area_code)
LEFT JOIN (
    SELECT right_code AS area_code, sum(overlap_pop) AS people
    FROM population_overlap WHERE left_layer = 'LSOA11' GROUP BY ALL
) AS points USING (area_code)
WHERE layer = 'PARL25'
