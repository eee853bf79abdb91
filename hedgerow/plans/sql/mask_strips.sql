-- Each layer's mask, the union of its hulls, as quadrilaterals that do not overlap.
-- uses: hull_sides
WITH sides AS (
    SELECT *, (y1 - y0) / (x1 - x0) AS slope FROM hull_sides
), walls AS (
    SELECT layer, unnest([x0, x1]) AS x FROM sides
    UNION
    SELECT a.layer, a.x0 + (b.y0 + (a.x0 - b.x0) * b.slope - a.y0) / (a.slope - b.slope) AS x
    FROM sides AS a JOIN sides AS b ON a.layer = b.layer AND a.x0 < b.x1 AND b.x0 < a.x1
    WHERE a.slope > b.slope AND x > greatest(a.x0, b.x0) + 1e-7 AND x < least(a.x1, b.x1) - 1e-7
), pieces AS (
    SELECT layer, x AS min_x, max_x, side, y0 + (x - x0) * slope AS floor0, y0 + (max_x - x0) * slope AS floor1,
           row_number() OVER (PARTITION BY layer, x ORDER BY floor0 + floor1 - side * 1e-8) AS level
    FROM (SELECT *, lead(x) OVER (PARTITION BY layer ORDER BY x) AS max_x FROM walls)
    JOIN sides USING (layer) WHERE x0 <= x AND max_x <= x1
), borders AS (
    SELECT * FROM pieces QUALIFY sum(side) OVER (PARTITION BY layer, min_x ORDER BY level) = greatest(side, 0)
)
SELECT layer, min_x, max_x, floor0, floor1, lead(floor0) OVER up AS roof0, lead(floor1) OVER up AS roof1
FROM borders WINDOW up AS (PARTITION BY layer, min_x ORDER BY level) QUALIFY side = 1
