-- The difference between the completeness tables without and with the later revisions.
WITH revisions AS (
    SELECT *, unnest(['old', 'new']) AS state FROM citations
    UNION ALL BY NAME
    SELECT *, 'new' AS state FROM citation_updates
), claims AS (
    SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file, state,
        coalesce(abstract <> '', false)::INT AS has_abstract,
        coalesce(title <> '', false)::INT AS has_title,
        coalesce(len(mesh) > 0, false)::INT AS has_mesh,
        coalesce(year <> '', false)::INT AS has_year
    FROM revisions
), one_per_doi AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY state, doi
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC,
            has_abstract DESC, has_title DESC, has_mesh DESC, has_year DESC) = 1
), one_per_pmid AS (
    SELECT * FROM one_per_doi
    QUALIFY row_number() OVER (
        PARTITION BY state, pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC,
            has_abstract DESC, has_title DESC, has_mesh DESC, has_year DESC) = 1
)
SELECT pmid,
    CASE WHEN o.doi IS NULL THEN 'insert' WHEN n.doi IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    o.doi AS old_doi, n.doi, n.has_abstract, n.has_title, n.has_mesh, n.has_year
FROM (FROM one_per_pmid WHERE state = 'old' AND doi <> '') AS o
FULL JOIN (FROM one_per_pmid WHERE state = 'new' AND doi <> '') AS n USING (pmid)
WHERE (o.doi, o.has_abstract, o.has_title, o.has_mesh, o.has_year)
    IS DISTINCT FROM (n.doi, n.has_abstract, n.has_title, n.has_mesh, n.has_year)
