-- Each XML file with the output that was written for it within a day, if any.
SELECT f.file_name, f.modified_at AS arrived_at, s.modified_at AS staged_at,
    s.modified_at IS NULL AS overdue
FROM landing_files AS f
LEFT JOIN staged_files AS s
    ON s.file_name = split_part(f.file_name, '.', 1) || '.parquet' AND s.size_bytes > 0
    AND s.modified_at BETWEEN f.modified_at AND f.modified_at + INTERVAL 24 HOURS
WHERE ends_with(f.file_name, '.xml') OR ends_with(f.file_name, '.xml.gz')
