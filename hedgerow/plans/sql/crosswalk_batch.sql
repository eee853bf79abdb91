-- uses: area_overlap, population_overlap
SELECT left_layer, right_layer, left_code, right_code, round_even(COLUMNS('overlap|original') * 100, 0) / 100
FROM (
    SELECT left_layer, right_layer, left_code, right_code, round(overlap_area, 6) AS overlap_area,
           round(original_area, 6) AS original_area, round(percentage_overlap_area, 10) AS percentage_overlap_area,
           coalesce(percentage_overlap_pop, 0) AS percentage_overlap_pop, coalesce(overlap_pop, 0) AS overlap_pop,
           coalesce(original_pop, 0) AS original_pop
    FROM area_overlap LEFT JOIN population_overlap USING (left_layer, right_layer, left_code, right_code)
)
