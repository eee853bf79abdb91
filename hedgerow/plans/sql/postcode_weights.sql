-- uses: located_points, usable_population
SELECT lsoa11, count(DISTINCT postcode) AS postcode_count, pop,
       coalesce(nullif((pop / postcode_count)::FLOAT, 0), 1) AS weight
FROM located_points JOIN usable_population USING (lsoa11) WHERE pop IS NOT NULL GROUP BY lsoa11, pop
