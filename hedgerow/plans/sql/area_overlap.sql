-- uses: shared_land
SELECT left_layer, right_layer, left_code, part.right_code, part.area AS overlap_area, whole.area AS original_area,
       part.area / whole.area AS percentage_overlap_area
FROM shared_land AS part JOIN shared_land AS whole USING (left_layer, right_layer, left_code)
WHERE part.right_code IS NOT NULL AND whole.right_code IS NULL AND part.area > 1e-6
  AND round(percentage_overlap_area, 11) >= 0.01
