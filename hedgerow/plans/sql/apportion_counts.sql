-- uses: people_shared
SELECT layer AS source_layer, metric, stat_year, right_code AS parl25,
       sum(amount * coalesce(percentage_overlap_pop, 1)) AS amount, count(DISTINCT area_code) AS source_areas
FROM (SELECT DISTINCT * FROM area_statistics WHERE metric_kind = 'count' AND amount IS NOT NULL)
LEFT JOIN people_shared ON left_layer = layer AND left_code = area_code AND right_layer = 'PARL25'
WHERE layer IN ('LSOA11', 'PARL10', 'LAD23') GROUP BY ALL
