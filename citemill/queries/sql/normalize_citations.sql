-- Every article's distinct headings, substances and grants, numbered by first appearance.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), lists AS (
    SELECT pmid, 'mesh' AS kind, mesh AS items FROM articles
    UNION ALL SELECT pmid, 'chemical', chemical FROM articles
    UNION ALL SELECT pmid, 'grants', grants FROM articles
), entries AS (
    SELECT pmid, kind, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists
), links AS (
    SELECT pmid, kind, item, row_number() OVER (PARTITION BY pmid, kind ORDER BY min(place)) AS n
    FROM entries WHERE item <> '' GROUP BY pmid, kind, item
)
SELECT pmid, coalesce(kind, 'none') AS kind, coalesce(item, '') AS item,
    coalesce(n, 0)::INT AS position, lower(coalesce(doi, '')) AS doi,
    coalesce(year, '') AS year, coalesce(journal_issn, '') AS journal_issn
FROM articles LEFT JOIN links USING (pmid)
