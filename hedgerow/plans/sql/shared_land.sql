-- The area that two areas share, within a layer and for the layer pairs; a null right code is the right layer's mask.
-- uses: ground_strips, mask_strips, layer_pairs
WITH strips AS (
    SELECT *, unnest(range(floor(min_x / 16)::BIGINT, floor(max_x / 16)::BIGINT + 1)) AS band
    FROM (FROM ground_strips UNION ALL BY NAME FROM mask_strips)
), overlaid AS (
    SELECT left_layer, right_layer, a.area_code AS left_code, b.area_code AS right_code,
           greatest(a.min_x, b.min_x) AS west, least(a.max_x, b.max_x) AS east, a, b
    FROM (FROM layer_pairs UNION SELECT layer, layer FROM boundaries)
    JOIN strips AS a ON a.layer = left_layer
    JOIN strips AS b ON b.layer = right_layer AND a.band = b.band AND a.min_x < b.max_x AND b.min_x < a.max_x
     AND least(a.floor0, a.floor1) < greatest(b.roof0, b.roof1)
     AND least(b.floor0, b.floor1) < greatest(a.roof0, a.roof1)
    WHERE a.band = floor(west / 16) AND left_code IS NOT NULL AND (left_layer != right_layer OR left_code < right_code)
), lines AS (
    -- What two intervals share is a signed sum of how far each end of one lies above each end of the other.
    SELECT *, unnest([1, -1, -1, 1]) AS sign,
           unnest([a.roof0, a.roof0, a.floor0, a.floor0]) AS a0, unnest([a.roof1, a.roof1, a.floor1, a.floor1]) AS a1,
           unnest([b.floor0, b.roof0, b.floor0, b.roof0]) AS b0, unnest([b.floor1, b.roof1, b.floor1, b.roof1]) AS b1
    FROM overlaid
), gaps AS (
    SELECT *, (a1 - a0) / (a.max_x - a.min_x) AS a_slope, (b1 - b0) / (b.max_x - b.min_x) AS b_slope,
           a0 - b0 + (west - a.min_x) * a_slope - (west - b.min_x) * b_slope AS at_west,
           at_west + (east - west) * (a_slope - b_slope) AS at_east,
           least(at_west, at_east) AS low, greatest(at_west, at_east) AS high
    FROM lines
)
SELECT left_layer, right_layer, left_code, right_code,
       sum(sign * (east - west) / 2
           * CASE WHEN high <= 0 THEN 0 WHEN low >= 0 THEN low + high ELSE high * high / (high - low) END) AS area
FROM gaps GROUP BY ALL
