-- uses: crosswalk_batch
SELECT left_code AS parl10, right_code AS parl25, COLUMNS('overlap|original')
FROM crosswalk_batch WHERE left_layer = 'PARL10' AND right_layer = 'PARL25'
