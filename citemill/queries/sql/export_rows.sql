-- Staged rows in the flat shape of the full-record table.
SELECT pmid,
    coalesce(journal_issn, '') AS journal_issn,
    coalesce(array_to_string(grants, ' '), '') AS grants,
    coalesce(array_to_string(chemical, ' '), '') AS chemical,
    coalesce(CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year::INT END, 0) AS pub_year,
    pub_year AS year,
    coalesce(array_to_string(mesh, ' '), '') AS mesh,
    coalesce(doi, '') AS doi,
    coalesce(abstract, '') AS abstract,
    coalesce(title, '') AS title
FROM citations
