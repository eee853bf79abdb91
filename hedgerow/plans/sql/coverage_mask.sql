-- uses: hull_sides, mask_strips
SELECT layer, count(DISTINCT area_code) AS area_count, mask_area,
       sum(-side * (x1 - x0) * (y0 + y1) / 2) AS hull_area_sum,
       min(x0) AS min_x, min(least(y0, y1)) AS min_y, max(x1) AS max_x, max(greatest(y0, y1)) AS max_y
FROM hull_sides JOIN (
    SELECT layer, sum((max_x - min_x) * (roof0 - floor0 + roof1 - floor1) / 2) AS mask_area FROM mask_strips GROUP BY 1
) USING (layer)
GROUP BY layer, mask_area
