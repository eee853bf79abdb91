-- uses: answered_lines
SELECT *, line_count / sum(line_count) OVER (PARTITION BY list_id) AS share,
       (row_number() OVER (PARTITION BY list_id ORDER BY line_count DESC, area_id))::INT AS area_rank
FROM (
    SELECT list_id, area_id, count(DISTINCT line_id) AS line_count, count(DISTINCT cleaned) AS postcode_count
    FROM answered_lines WHERE area_id IS NOT NULL GROUP BY ALL
)
