-- uses: answered_lines
SELECT list_id, count(*) AS line_count, count(*) FILTER (outcome = 1) AS blank,
       count(*) FILTER (outcome = 2) AS malformed, count(*) FILTER (outcome = 3) AS excluded,
       count(*) FILTER (outcome = 4) AS no_area, count(*) FILTER (outcome = 5) AS converted,
       converted / line_count AS converted_share
FROM (
    SELECT DISTINCT line_id, list_id,
           CASE WHEN cleaned IS NULL OR cleaned = '' THEN 1 WHEN NOT well_formed THEN 2 WHEN excluded THEN 3
                WHEN area_id IS NULL THEN 4 ELSE 5 END AS outcome
    FROM answered_lines
)
GROUP BY list_id
