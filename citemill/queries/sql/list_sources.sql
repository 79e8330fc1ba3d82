-- The smallest XML file name of each stem.
SELECT split_part(file_name, '.', 1) AS source_file, file_name,
    count(*) OVER (PARTITION BY source_file) AS n_candidates,
    ends_with(file_name, '.gz') AS compressed, octet_length(content) AS size_bytes, modified_at
FROM landing_files
WHERE ends_with(file_name, '.xml') OR ends_with(file_name, '.xml.gz')
QUALIFY file_name = min(file_name) OVER (PARTITION BY source_file)
