-- Each article's revisions in order, with the fields that each changed.
WITH revisions AS (
    SELECT DISTINCT pmid, source_file, record_no, date_revised,
        lower(coalesce(doi, '')) AS doi, coalesce(year, '') AS year,
        coalesce(title, '') AS title, coalesce(abstract, '') AS abstract,
        coalesce(list_sort(list_distinct(list_filter(mesh, lambda item: item <> ''))), []) AS mesh
    FROM citations
)
SELECT pmid, (row_number() OVER history)::INT AS revision_no, source_file, record_no,
    date_revised AS valid_from, lead(date_revised) OVER history AS valid_to,
    lead(pmid) OVER history IS NULL AS is_current,
    CASE WHEN revision_no > 1 THEN concat_ws(',',
        CASE WHEN doi <> lag(doi) OVER history THEN 'doi' END,
        CASE WHEN year <> lag(year) OVER history THEN 'year' END,
        CASE WHEN title <> lag(title) OVER history THEN 'title' END,
        CASE WHEN abstract <> lag(abstract) OVER history THEN 'abstract' END,
        CASE WHEN mesh <> lag(mesh) OVER history THEN 'mesh' END) END AS changed
FROM revisions
WINDOW history AS (PARTITION BY pmid ORDER BY date_revised NULLS FIRST, source_file, record_no)
