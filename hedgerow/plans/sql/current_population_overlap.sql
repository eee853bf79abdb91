-- The old-to-new-seat population overlap as rebuilt after all changes.
-- uses: merge_postcode_changes, proxy_points, containment, usable_population
WITH weighted AS (
    SELECT old.area_code AS parl10, new.area_code AS parl25,
           coalesce(nullif((pop / count(DISTINCT postcode) OVER (PARTITION BY lsoa11))::FLOAT, 0), 1) AS weight
    FROM (FROM merge_postcode_changes UNION ALL BY NAME FROM proxy_points)
    JOIN (FROM containment WHERE layer = 'LSOA11') AS small USING (eastings, northings)
    JOIN usable_population ON lsoa11 = small.area_code AND pop IS NOT NULL
    LEFT JOIN (FROM containment WHERE layer = 'LAD23') AS district USING (eastings, northings)
    LEFT JOIN (FROM containment WHERE layer = 'PARL10') AS old USING (eastings, northings)
    LEFT JOIN (FROM containment WHERE layer = 'PARL25') AS new USING (eastings, northings)
)
SELECT parl10, parl25, overlap_pop / sum(overlap_pop) OVER per_seat AS percentage_overlap_pop, overlap_pop,
       sum(overlap_pop) OVER per_seat AS original_pop
FROM (SELECT parl10, parl25, sum(weight) AS overlap_pop FROM weighted WHERE parl10 IS NOT NULL GROUP BY ALL)
WINDOW per_seat AS (PARTITION BY parl10)
