-- uses: answered_lines, read_lookup_json
SELECT line_id, list_id, line_no, area_id,
       CASE coalesce(output_type, 'name') WHEN 'id' THEN area_id WHEN 'name' THEN name WHEN 'gss_code' THEN gss_code
            WHEN 'three_code' THEN three_code WHEN 'name_cy' THEN name_cy END AS result
FROM answered_lines LEFT JOIN read_lookup_json USING (folder, area_id)
