-- uses: published_lookup, cleaned_texts
WITH keys AS (
    SELECT postcode_key AS key, min(short_code) AS area_id
    FROM published_lookup JOIN cleaned_texts ON text = postcode WHERE well_formed GROUP BY postcode_key
), marked AS (
    SELECT *, lag(key) OVER in_order IS NULL OR area_id IS DISTINCT FROM lag(area_id) OVER in_order AS opens
    FROM keys WINDOW in_order AS (ORDER BY key)
)
SELECT pos, min(key) AS range_start, area_id, count(*) AS postcode_count
FROM (SELECT *, (sum(opens::INT) OVER (ORDER BY key) - 1)::BIGINT AS pos FROM marked) GROUP BY pos, area_id
