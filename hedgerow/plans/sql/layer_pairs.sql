SELECT * FROM (
    VALUES ('LSOA11', 'PARL25'), ('PARL10', 'PARL25'), ('PARL25', 'PARL10'), ('PARL25', 'LAD23'), ('PARL10', 'LAD23')
) AS pairs (left_layer, right_layer)
