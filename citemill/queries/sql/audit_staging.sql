-- Rows, copies and missing positions of each staged source.
SELECT source_file, count(*) AS n_rows,
    count(*) - count(DISTINCT (pmid, record_no)) AS n_copies,
    count(DISTINCT pmid) AS n_pmids,
    greatest(max(record_no), 0) - count(DISTINCT record_no) FILTER (record_no > 0)
        AS n_missing_positions,
    min(date_revised) AS first_revised, max(date_revised) AS last_revised,
    source_file || '.parquet' IN (SELECT file_name FROM staged_files WHERE size_bytes > 0) AS listed
FROM citations
GROUP BY source_file
