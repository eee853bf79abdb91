-- uses: converter_documents
WITH lists AS (
    SELECT folder, (document -> 'postcode_keys')::BIGINT[] AS deltas, (document -> 'value_key')::BIGINT[] AS numbers,
           (document -> 'value_values')::VARCHAR[] AS ids
    FROM converter_documents WHERE file_name = 'ranges.json'
), entries AS (
    SELECT folder, ids, unnest(deltas) AS delta, unnest(numbers) AS number, generate_subscripts(deltas, 1) - 1 AS pos
    FROM lists WHERE len(deltas) = len(numbers) AND ids IS NOT NULL
)
SELECT folder, pos::INT AS pos, (sum(delta) OVER (PARTITION BY folder ORDER BY pos))::BIGINT AS range_start,
       ids[greatest(0, arg_max(number, pos) FILTER (number != 0 OR pos < 2)
                       OVER (PARTITION BY folder, pos % 2 ORDER BY pos))] AS area_id
FROM entries
