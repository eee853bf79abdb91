-- uses: cleaned_texts
SELECT pasted_at::DATE AS usage_day, coalesce(output_type, 'name') AS output_type, count(*) AS line_count,
       count(*) FILTER (well_formed) AS well_formed_count, count(DISTINCT list_id) AS list_count
FROM (SELECT DISTINCT * FROM pasted_postcodes) LEFT JOIN cleaned_texts ON text = raw_text GROUP BY 1, 2
