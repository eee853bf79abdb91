-- The lower (side 1) and upper (side -1) edges of each ground's convex hull, from west to east.
-- uses: ground_strips
WITH extremes AS (
    SELECT layer, area_code, side, x, min(side * y) AS y
    FROM (
        SELECT layer, area_code, unnest([1, 1, -1, -1]) AS side, unnest([min_x, max_x, min_x, max_x]) AS x,
               unnest([floor0, floor1, roof0, roof1]) AS y
        FROM ground_strips
    )
    GROUP BY layer, area_code, side, x
), corners AS (
    SELECT a.* FROM extremes AS a JOIN extremes AS b USING (area_code, side)
    GROUP BY ALL
    HAVING coalesce(min((b.y - a.y) / (b.x - a.x)) FILTER (b.x > a.x)
                  - max((b.y - a.y) / (b.x - a.x)) FILTER (b.x < a.x), 1) > 1e-9
)
SELECT layer, area_code, side, x AS x0, side * y AS y0, lead(x) OVER along AS x1, side * lead(y) OVER along AS y1
FROM corners WINDOW along AS (PARTITION BY area_code, side ORDER BY x) QUALIFY x1 IS NOT NULL
