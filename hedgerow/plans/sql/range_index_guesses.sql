-- uses: answered_lines, cleaned_texts
SELECT cleaned, area_id, count(DISTINCT line_id) AS line_count, count(DISTINCT list_id) AS list_count,
       min(pasted_at)::DATE AS first_day
FROM answered_lines ANTI JOIN (FROM postcode_points JOIN cleaned_texts ON text = postcode) USING (cleaned)
WHERE area_id IS NOT NULL GROUP BY ALL
