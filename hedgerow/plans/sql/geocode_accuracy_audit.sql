-- Postcodes more than 250 m from every other of their sector, from a comparison with all of those.
-- uses: cleaned_texts
WITH placed AS (
    SELECT DISTINCT postcode, eastings, northings, cleaned[:-4] || ' ' || cleaned[-3] AS sector
    FROM postcode_points JOIN cleaned_texts ON text = postcode
    WHERE well_formed AND abs(eastings) + abs(northings) > 0
)
SELECT own.postcode, own.eastings, own.northings, own.sector, count(*) AS other_postcodes,
       sqrt(avg(other.eastings - own.eastings) ** 2 + avg(other.northings - own.northings) ** 2) AS from_centre_m
FROM placed AS own JOIN placed AS other ON own.sector = other.sector AND own.postcode != other.postcode
GROUP BY ALL
HAVING min((own.eastings - other.eastings) ** 2 + (own.northings - other.northings) ** 2) > 250 ** 2
