-- Area and centroid of every area that has ground, from two triangles per strip.
-- uses: ground_strips
SELECT layer, area_code, sum(west + east) AS area,
       sum(west * (2 * min_x + max_x) + east * (min_x + 2 * max_x)) / (3 * area) AS x,
       sum(west * (floor0 + roof0 + floor1) + east * (roof0 + floor1 + roof1)) / (3 * area) AS y
FROM (
    SELECT *, (max_x - min_x) * (roof0 - floor0) / 2 AS west, (max_x - min_x) * (roof1 - floor1) / 2 AS east
    FROM ground_strips
)
GROUP BY layer, area_code
