-- uses: located_points
SELECT * EXCLUDE (eastings, northings) FROM located_points
