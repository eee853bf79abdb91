-- Population overlaps of the layer pairs, and from districts to new seats.
-- uses: weighted_rows, layer_pairs
SELECT * EXCLUDE (overlap_pop, original_pop), overlap_pop / original_pop AS percentage_overlap_pop, overlap_pop,
       original_pop
FROM (
    SELECT *, sum(overlap_pop) OVER (PARTITION BY left_layer, right_layer, left_code) AS original_pop
    FROM (
        SELECT left_layer, right_layer, codes[left_layer] AS left_code, codes[right_layer] AS right_code,
               sum(weight) AS overlap_pop
        FROM weighted_rows JOIN (FROM layer_pairs UNION SELECT 'LAD23', 'PARL25') ON codes[left_layer] IS NOT NULL
        GROUP BY ALL
    )
)
