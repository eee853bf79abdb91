-- uses: population_overlap
WITH RECURSIVE links AS (
    SELECT unnest([left_code, right_code]) AS here, unnest([right_code, left_code]) AS there
    FROM population_overlap
    WHERE left_layer = 'PARL10' AND right_layer = 'PARL25' AND right_code IS NOT NULL AND percentage_overlap_pop > 0.05
), reached AS (
    SELECT area_code, layer, area_code AS here FROM boundaries WHERE layer IN ('PARL10', 'PARL25')
    UNION
    SELECT area_code, layer, there FROM reached JOIN links USING (here)
)
SELECT reached.area_code, reached.layer, min(here) AS block_code, count(*) FILTER (other.layer = 'PARL10') AS old_seats,
       count(*) FILTER (other.layer = 'PARL25') AS new_seats
FROM reached JOIN boundaries AS other ON other.area_code = here GROUP BY reached.area_code, reached.layer
