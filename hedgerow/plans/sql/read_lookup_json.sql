-- uses: converter_documents
SELECT folder, entry.key AS area_id, entry.value ->> 'name' AS name, entry.value ->> 'gss_code' AS gss_code,
       entry.value ->> 'three_code' AS three_code, entry.value ->> 'name_cy' AS name_cy
FROM (
    SELECT folder, unnest(map_entries(document::MAP(VARCHAR, JSON))) AS entry
    FROM converter_documents WHERE file_name = 'areas.json'
)
