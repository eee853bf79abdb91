-- uses: population_overlap
WITH chained AS (
    SELECT a.left_code AS parl10, b.right_code AS lad23, count(*)::INT AS routes,
           sum(a.percentage_overlap_pop * b.percentage_overlap_pop) AS share
    FROM population_overlap AS a JOIN population_overlap AS b ON a.right_code = b.left_code
    WHERE a.left_layer = 'PARL10' AND b.right_layer = 'LAD23' AND b.right_code IS NOT NULL GROUP BY ALL
), direct AS (
    SELECT left_code AS parl10, right_code AS lad23, percentage_overlap_pop AS share
    FROM population_overlap WHERE left_layer = 'PARL10' AND right_layer = 'LAD23' AND right_code IS NOT NULL
)
SELECT parl10, lad23, coalesce(chained.share, 0) AS chained_share, coalesce(direct.share, 0) AS direct_share,
       coalesce(routes, 0) AS route_count
FROM chained FULL JOIN direct USING (parl10, lad23)
