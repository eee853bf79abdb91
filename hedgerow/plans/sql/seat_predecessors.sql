-- uses: population_overlap
SELECT new.left_code AS parl25, new.right_code AS predecessor, (count(*) OVER per_seat)::INT AS predecessor_count,
       overlap_pop / new.original_pop AS share_of_new, overlap_pop / old.original_pop AS share_of_old,
       overlap_pop / (new.original_pop + old.original_pop - overlap_pop) AS similarity
FROM population_overlap AS new
JOIN (SELECT DISTINCT left_code, original_pop FROM population_overlap WHERE right_layer = 'PARL25') AS old
  ON old.left_code = new.right_code
WHERE right_layer = 'PARL10' WINDOW per_seat AS (PARTITION BY new.left_code)
QUALIFY row_number() OVER (per_seat ORDER BY round_even(overlap_pop * 100, 0) DESC, right_code) = 1
