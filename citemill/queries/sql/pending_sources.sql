-- The sources whose stem no staged entry has.
SELECT split_part(file_name, '.', 1) AS source_file, file_name, octet_length(content) AS size_bytes
FROM landing_files
WHERE (ends_with(file_name, '.xml') OR ends_with(file_name, '.xml.gz'))
    AND source_file NOT IN (SELECT split_part(file_name, '.', 1) FROM staged_files)
QUALIFY file_name = min(file_name) OVER (PARTITION BY source_file)
