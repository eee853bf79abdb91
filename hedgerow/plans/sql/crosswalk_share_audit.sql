-- uses: area_overlap, population_overlap, layer_pairs
WITH land AS (
    SELECT right_layer, left_code, count(*)::INT AS pairs, sum(percentage_overlap_area) AS share
    FROM area_overlap GROUP BY ALL
), people AS (
    SELECT right_layer, left_code, sum(overlap_pop) FILTER (overlap_area IS NOT NULL) AS kept,
           sum(overlap_pop) FILTER (overlap_area IS NULL AND right_code IS NOT NULL) AS cut,
           sum(overlap_pop) FILTER (right_code IS NULL) AS unplaced
    FROM population_overlap LEFT JOIN area_overlap USING (left_layer, right_layer, left_code, right_code) GROUP BY ALL
)
SELECT left_layer, right_layer, left_code, coalesce(pairs, 0) AS kept_pairs, coalesce(share, 0) AS area_share_sum,
       coalesce(kept, 0) AS kept_pop, coalesce(cut, 0) AS cut_pop, coalesce(unplaced, 0) AS unplaced_pop
FROM layer_pairs JOIN (SELECT layer AS left_layer, area_code AS left_code FROM boundaries) USING (left_layer)
LEFT JOIN land USING (right_layer, left_code) LEFT JOIN people USING (right_layer, left_code)
