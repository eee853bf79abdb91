-- uses: shared_land
SELECT left_layer, right_layer, share_from, count(*) AS pair_count, count(DISTINCT left_code) AS left_area_count,
       sum(area) AS overlap_area
FROM (
    SELECT part.*, round(part.area / whole.area, 11) AS share
    FROM shared_land AS part JOIN shared_land AS whole USING (left_layer, right_layer, left_code)
    WHERE part.right_code IS NOT NULL AND whole.right_code IS NULL AND round(part.area, 6) > 0.01
)
ASOF JOIN (SELECT unnest([0, 0.001, 0.005, 0.01, 0.02, 0.05, 0.5])::DOUBLE AS share_from) ON share >= share_from
GROUP BY ALL
