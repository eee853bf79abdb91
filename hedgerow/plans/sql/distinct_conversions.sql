-- uses: convert_postcodes
SELECT DISTINCT * FROM convert_postcodes
