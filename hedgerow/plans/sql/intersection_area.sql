-- uses: shared_land, ground_measures
SELECT left_code AS parl25, right_code AS lad23, shared.area AS overlap_area, seat.area AS seat_area,
       district.area AS district_area, shared.area / seat.area AS seat_share,
       shared.area / district.area AS district_share
FROM shared_land AS shared
JOIN ground_measures AS seat ON seat.area_code = left_code
JOIN ground_measures AS district ON district.area_code = right_code
WHERE left_layer = 'PARL25' AND right_layer = 'LAD23' AND round(shared.area, 7) > 0.01
