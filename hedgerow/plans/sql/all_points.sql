-- uses: proxy_points
SELECT postcode, eastings, northings FROM postcode_points UNION SELECT postcode, eastings, northings FROM proxy_points
