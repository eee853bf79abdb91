-- The smallest new seat and district that each position is inside.
-- uses: containment
SELECT eastings, northings, min(area_code) FILTER (layer = 'PARL25') AS parl25,
       min(area_code) FILTER (layer = 'LAD23') AS lad23
FROM containment GROUP BY ALL
