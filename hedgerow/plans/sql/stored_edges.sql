-- Every stored edge, with the direction (1 or -1) of its ring's net area. Ring 1 of a polygon is its shell.
-- uses: stored_rings
WITH words AS (
    SELECT * EXCLUDE (found), unnest(found) AS w, generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT * EXCLUDE (digits), regexp_extract_all(digits, '.{16}') AS found FROM stored_rings)
), numbers AS (
    SELECT *, unhex(if(little, w[15:16] || w[13:14] || w[11:12] || w[9:10] || w[7:8] || w[5:6] || w[3:4] || w[1:2], w))
              ::BIT::DOUBLE AS value
    FROM words
), vertices AS (
    SELECT area_code, polygon, ring, place // 2 AS vertex, arg_min(value, place) AS x0, arg_max(value, place) AS y0
    FROM numbers GROUP BY ALL
), edges AS (
    SELECT *, lead(x0) OVER in_ring AS x1, lead(y0) OVER in_ring AS y1
    FROM vertices WINDOW in_ring AS (PARTITION BY area_code, polygon, ring ORDER BY vertex)
)
SELECT layer, edges.*, sign(sum(x0 * y1 - x1 * y0) OVER (PARTITION BY area_code, polygon, ring)) AS direction
FROM edges JOIN boundaries USING (area_code)
WHERE x0 != x1 OR y0 != y1
