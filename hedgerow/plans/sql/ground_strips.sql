-- Each area's ground as quadrilaterals between neighbouring edges and neighbouring vertices or crossings.
-- uses: stored_edges
WITH slanted AS (
    SELECT *, least(x0, x1) AS west, greatest(x0, x1) AS east, x1 - x0 AS dx, y1 - y0 AS dy
    FROM stored_edges WHERE x0 != x1
), walls AS (
    SELECT area_code, unnest([x0, x1]) AS x FROM slanted
    UNION
    SELECT a.area_code, a.x0 + a.dx * ((b.x0 - a.x0) * b.dy - (b.y0 - a.y0) * b.dx) / (a.dx * b.dy - a.dy * b.dx) AS x
    FROM slanted AS a JOIN slanted AS b ON a.area_code = b.area_code AND a.west < b.east AND b.west < a.east
    WHERE a.dx * b.dy > a.dy * b.dx AND x > greatest(a.west, b.west) AND x < least(a.east, b.east)
), pieces AS (
    SELECT layer, area_code, polygon, ring, x AS min_x, max_x, sign(dx) * direction AS step,
           y0 + (x - x0) * dy / dx AS floor0, y0 + (max_x - x0) * dy / dx AS floor1,
           row_number() OVER (PARTITION BY area_code, x ORDER BY floor0 + floor1) AS level
    FROM (SELECT *, lead(x) OVER (PARTITION BY area_code ORDER BY x) AS max_x FROM walls)
    JOIN slanted USING (area_code) WHERE west <= x AND max_x <= east
), rings AS (
    SELECT *, sum(step) OVER (PARTITION BY area_code, min_x, polygon, ring ORDER BY level) AS winding,
           ((winding > 0)::INT - (winding - step > 0)::INT) * if(ring = 1, 1, -1) AS ring_step
    FROM pieces
), polygons AS (
    SELECT *, sum(ring_step) OVER (PARTITION BY area_code, min_x, polygon ORDER BY level) AS depth,
           (depth > 0)::INT - (depth - ring_step > 0)::INT AS polygon_step
    FROM rings
)
SELECT layer, area_code, min_x, max_x, floor0, floor1, lead(floor0) OVER up AS roof0, lead(floor1) OVER up AS roof1
FROM polygons WINDOW up AS (PARTITION BY area_code, min_x ORDER BY level)
QUALIFY sum(polygon_step) OVER up > 0 AND roof0 + roof1 - floor0 - floor1 > 1e-7
