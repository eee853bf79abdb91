-- uses: published_lookup, cleaned_texts
WITH counts AS (
    SELECT prefix_level, prefix, short_code, count(*) AS postcode_count
    FROM (
        SELECT short_code, unnest(['outward', 'sector']) AS prefix_level,
               unnest([cleaned[:-4], cleaned[:-4] || ' ' || cleaned[-3]]) AS prefix
        FROM published_lookup JOIN cleaned_texts ON text = postcode WHERE well_formed
    )
    GROUP BY ALL
)
SELECT *, postcode_count / sum(postcode_count) OVER (PARTITION BY prefix) AS share,
       short_code IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY prefix, short_code IS NULL ORDER BY postcode_count DESC, short_code
       ) AS is_main
FROM counts
