-- uses: containment
WITH hits AS (
    SELECT layer, country_code, postcode, count(area_code) AS areas,
           eastings IS NULL OR northings IS NULL OR (eastings = 0 AND northings = 0) AS unplaced
    FROM (SELECT DISTINCT *, unnest(['LSOA11', 'LAD23', 'PARL10', 'PARL25']) AS layer FROM postcode_points)
    LEFT JOIN containment USING (layer, eastings, northings)
    GROUP BY ALL
)
SELECT layer, country_code, count(*) AS postcode_count, count(*) FILTER (unplaced) AS no_position,
       count(*) FILTER (NOT unplaced AND areas = 0) AS in_none, count(*) FILTER (NOT unplaced AND areas = 1) AS in_one,
       count(*) FILTER (NOT unplaced AND areas > 1) AS in_several
FROM hits GROUP BY layer, country_code
