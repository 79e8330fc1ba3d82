-- Each article's latest revision after the updates; a tie goes to the stored row.
WITH revisions AS (
    SELECT *, false AS is_update FROM citations
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM citation_updates
), latest AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC, is_update) = 1
)
SELECT pmid, doi, date_revised, year, journal_issn, journal_title, title, abstract,
    coalesce(array_to_string(grants, '|'), '') AS grants,
    coalesce(array_to_string(mesh, '|'), '') AS mesh,
    coalesce(array_to_string(chemical, '|'), '') AS chemical,
    source_file, record_no,
    CASE WHEN NOT is_update THEN 'kept'
        WHEN pmid IN (SELECT pmid FROM citations) THEN 'updated'
        ELSE 'inserted' END AS action
FROM latest
