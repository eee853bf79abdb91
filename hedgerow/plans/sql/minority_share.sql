-- uses: crosswalk_batch, layer_pairs
SELECT 0.5::DOUBLE AS threshold, left_layer AS parl,
       coalesce(sum(overlap_pop) FILTER (percentage_overlap_pop < 0.5), 0) AS below_pop,
       coalesce(sum(overlap_pop) FILTER (percentage_overlap_pop >= 0.5), 0) AS rest_pop,
       below_pop + rest_pop AS total_pop, below_pop / nullif(total_pop, 0) AS below_share,
       rest_pop / nullif(total_pop, 0) AS rest_share
FROM layer_pairs LEFT JOIN crosswalk_batch USING (left_layer, right_layer)
WHERE right_layer = 'LAD23' GROUP BY left_layer
