-- The exact shares that the land preview estimates.
-- uses: shared_land, ground_measures
SELECT left_code AS parl10, right_code AS parl25, shared.area / whole.area AS area_share
FROM shared_land AS shared JOIN ground_measures AS whole ON area_code = left_code
WHERE left_layer = 'PARL10' AND right_layer = 'PARL25' AND right_code IS NOT NULL
