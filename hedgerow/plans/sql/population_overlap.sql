-- uses: people_shared, layer_pairs
SELECT * FROM people_shared SEMI JOIN layer_pairs USING (left_layer, right_layer)
