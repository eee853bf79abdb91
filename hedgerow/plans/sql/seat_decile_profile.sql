-- uses: population_overlap
WITH ranked AS (
    SELECT area_code, metric, stat_year,
           1 + 10 * (rank() OVER (PARTITION BY metric, stat_year ORDER BY amount) - 1)
               // count(*) OVER (PARTITION BY metric, stat_year) AS decile
    FROM (SELECT DISTINCT * FROM area_statistics) SEMI JOIN boundaries USING (layer, area_code)
    WHERE layer = 'LSOA11' AND metric_kind = 'rate' AND isfinite(amount)
)
SELECT metric, stat_year, right_code AS parl25, decile::INT AS decile, count(*) AS small_area_count,
       sum(overlap_pop) AS population,
       population / sum(population) OVER (PARTITION BY metric, stat_year, right_code) AS share
FROM ranked JOIN population_overlap ON left_code = area_code AND left_layer = 'LSOA11' AND right_code IS NOT NULL
GROUP BY metric, stat_year, right_code, decile
