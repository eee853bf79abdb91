-- The exact counts that the distinct-postcode sketch estimates.
-- uses: answered_lines
SELECT area_id, count(*) AS row_count, count(DISTINCT cleaned) AS postcode_count
FROM answered_lines WHERE area_id IS NOT NULL GROUP BY ROLLUP (area_id)
