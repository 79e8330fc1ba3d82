-- Each revision of the feed once.
SELECT DISTINCT pmid, doi, date_revised, year, journal_issn, journal_title, title, abstract,
    coalesce(array_to_string(grants, '|'), '') AS grants,
    coalesce(array_to_string(mesh, '|'), '') AS mesh,
    coalesce(array_to_string(chemical, '|'), '') AS chemical,
    source_file, record_no, sent_at
FROM citation_updates
