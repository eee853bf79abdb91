-- The nearest positioned postcode to each position in the changes, from a comparison with all of them.
WITH nearest AS (
    SELECT c.eastings, c.northings,
           min({'squared': (c.eastings - p.eastings) ** 2 + (c.northings - p.northings) ** 2, 'postcode': p.postcode}) AS best
    FROM (SELECT DISTINCT eastings, northings FROM postcode_changes WHERE eastings + northings IS NOT NULL) AS c,
         (FROM postcode_points WHERE abs(eastings) + abs(northings) > 0) AS p
    GROUP BY ALL
)
SELECT eastings, northings, best.postcode AS nearest_postcode, sqrt(best.squared) AS distance_m FROM nearest
