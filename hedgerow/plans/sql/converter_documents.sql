SELECT split_part(file_path, '/', 2) AS folder, split_part(file_path, '/', 3) AS file_name,
       try(ltrim(decode(file_bytes), chr(65279))::JSON) AS document
FROM source_files WHERE regexp_full_match(file_path, 'converter/[^/]*/[^/]*')
