-- Every position in use with each area that it is inside: ground lies in every sector round it. A sector is probed
-- an infinitely small step along an edge through the point and a still smaller one to the left of that edge;
-- comparing lists decides ties in that order.
-- uses: stored_edges, all_points
WITH extents AS (
    SELECT area_code, min(x0) AS west, max(x0) AS east FROM stored_edges GROUP BY area_code
), banded AS (
    SELECT *, unnest(range(floor(least(y0, y1) / 32)::BIGINT, floor(greatest(y0, y1) / 32)::BIGINT + 1)) AS band
    FROM stored_edges JOIN extents USING (area_code)
), level AS MATERIALIZED (
    SELECT eastings, northings, layer, area_code, polygon, ring, direction,
           x0 - eastings AS ux, y0 - northings AS uy, x1 - eastings AS vx, y1 - northings AS vy
    FROM (SELECT eastings, northings FROM all_points UNION SELECT eastings, northings FROM postcode_changes)
    JOIN banded ON band = floor(northings / 32)::BIGINT AND eastings BETWEEN west AND east
     AND northings BETWEEN least(y0, y1) AND greatest(y0, y1)
), probes AS (
    SELECT eastings, northings, area_code, 1 AS dx, 0 AS dy FROM level
    UNION
    SELECT eastings, northings, area_code, unnest([vx - ux, ux - vx]), unnest([vy - uy, uy - vy])
    FROM level WHERE ux * vy = uy * vx AND ux * vx <= 0
), rings AS (
    SELECT eastings, northings, layer, area_code, dx, dy, polygon, ring,
           sum(direction * sign(vy - uy) * (
               ([uy, -dy, -dx] < [0, 0, 0]) != ([vy, -dy, -dx] < [0, 0, 0])
               AND ([ux * vy - uy * vx, (vx - ux) * dy - (vy - uy) * dx, (vx - ux) * dx + (vy - uy) * dy] > [0, 0, 0])
                   = (vy > uy)
           )::INT) > 0 AS covered
    FROM level JOIN probes USING (eastings, northings, area_code) GROUP BY ALL
), polygons AS (
    SELECT * EXCLUDE (ring, covered), bool_or(covered AND ring = 1) AND NOT bool_or(covered AND ring > 1) AS in_polygon
    FROM rings GROUP BY ALL
), sectors AS (
    SELECT * EXCLUDE (polygon, in_polygon), bool_or(in_polygon) AS in_area FROM polygons GROUP BY ALL
)
SELECT eastings, northings, layer, area_code FROM sectors GROUP BY ALL HAVING bool_and(in_area)
