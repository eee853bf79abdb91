-- uses: crosswalk_batch
SELECT left_layer, right_layer, left_code, right_code, if(overlap_pop > 0, 'population', 'area') AS basis,
       percentage_overlap_pop, percentage_overlap_area, (count(*) OVER per_area)::INT AS candidates
FROM crosswalk_batch WINDOW per_area AS (PARTITION BY left_layer, right_layer, left_code)
QUALIFY row_number() OVER (per_area ORDER BY overlap_pop DESC, overlap_area DESC, right_code) = 1
