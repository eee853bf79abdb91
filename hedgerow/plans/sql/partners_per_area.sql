-- uses: crosswalk_batch
SELECT left_layer AS layer, left_code AS seat_code, (count(*) FILTER (spans))::INT AS partner_count,
       string_agg(right_code, '|' ORDER BY overlap_pop DESC, right_code) FILTER (spans) AS partner_codes,
       first(right_code ORDER BY overlap_pop DESC, right_code) FILTER (spans) AS main_district,
       first(percentage_overlap_pop ORDER BY overlap_pop DESC, right_code) FILTER (spans) AS main_share
FROM (SELECT *, percentage_overlap_pop > 0.05 AS spans FROM crosswalk_batch WHERE right_layer = 'LAD23')
GROUP BY left_layer, left_code
