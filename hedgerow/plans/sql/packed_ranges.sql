-- The packed index, with area ids listed in rising order.
-- uses: build_range_index
SELECT pos, key_delta, if(repeats, 0, number)::INT AS value_key, repeats AS is_back_reference, area_id
FROM (
    SELECT *, range_start - lag(range_start, 1, 0) OVER (ORDER BY pos) AS key_delta,
           pos >= 2 AND area_id IS NOT DISTINCT FROM lag(area_id, 2) OVER (ORDER BY pos) AS repeats,
           dense_rank() OVER (ORDER BY area_id NULLS LAST) AS number
    FROM build_range_index
)
