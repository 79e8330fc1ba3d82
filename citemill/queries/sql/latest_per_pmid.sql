-- The latest revision of every article.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
)
SELECT pmid, doi, date_revised, year, journal_issn, journal_title, title, abstract,
    coalesce(array_to_string(grants, '|'), '') AS grants,
    coalesce(array_to_string(mesh, '|'), '') AS mesh,
    coalesce(array_to_string(chemical, '|'), '') AS chemical,
    source_file, record_no
FROM articles
