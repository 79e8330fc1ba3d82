-- The newest row of every lower-cased DOI.
WITH lowered AS (
    SELECT * REPLACE (lower(coalesce(doi, '')) AS doi) FROM citations
), newest AS (
    SELECT * FROM lowered
    QUALIFY row_number() OVER (
        PARTITION BY doi
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, record_no DESC) = 1
)
SELECT pmid, doi, date_revised, year, journal_issn, journal_title, title, abstract,
    coalesce(array_to_string(grants, '|'), '') AS grants,
    coalesce(array_to_string(mesh, '|'), '') AS mesh,
    coalesce(array_to_string(chemical, '|'), '') AS chemical,
    source_file, record_no
FROM newest
