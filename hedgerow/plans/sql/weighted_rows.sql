-- uses: located_points, postcode_weights
SELECT located_points.*, weight::DOUBLE AS weight,
       MAP {'LSOA11': lsoa11, 'LAD23': lad23, 'PARL10': parl10, 'PARL25': parl25} AS codes
FROM located_points JOIN postcode_weights USING (lsoa11)
