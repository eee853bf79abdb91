-- What the descriptors of the published package say, apart from their hashes.
-- uses: crosswalk_batch, layer_pairs
SELECT lower(left_layer || '_' || right_layer) || '_combo_overlap' AS resource,
       left_layer || '_' || right_layer || '_combo_overlap.parquet' AS file_name, count(left_code) AS row_count,
       count(DISTINCT left_code) = row_count AS left_unique, min(left_code) AS left_example,
       min(right_code) AS right_example
FROM layer_pairs LEFT JOIN crosswalk_batch USING (left_layer, right_layer) GROUP BY left_layer, right_layer
