-- The MD5 of each XML file beside the one that its checksum file states.
SELECT f.file_name, md5(f.content) AS actual_md5,
    nullif(lower(regexp_extract(decode(c.content), '[0-9A-Fa-f]{32}')), '') AS expected_md5,
    CASE WHEN expected_md5 IS NULL THEN 'unchecked'
        WHEN expected_md5 = actual_md5 THEN 'ok'
        ELSE 'mismatch' END AS status
FROM landing_files AS f
LEFT JOIN landing_files AS c ON c.file_name = f.file_name || '.md5'
WHERE ends_with(f.file_name, '.xml') OR ends_with(f.file_name, '.xml.gz')
