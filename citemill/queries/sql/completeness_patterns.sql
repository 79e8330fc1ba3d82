-- The published articles per combination of flags.
WITH claims AS (
    SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file,
        coalesce(abstract <> '', false)::INT AS has_abstract,
        coalesce(title <> '', false)::INT AS has_title,
        coalesce(len(mesh) > 0, false)::INT AS has_mesh,
        coalesce(year <> '', false)::INT AS has_year
    FROM citations
), one_per_doi AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY doi
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC,
            has_abstract DESC, has_title DESC, has_mesh DESC, has_year DESC) = 1
), one_per_pmid AS (
    SELECT * FROM one_per_doi
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC,
            has_abstract DESC, has_title DESC, has_mesh DESC, has_year DESC) = 1
)
SELECT has_abstract, has_title, has_mesh, has_year, count(*) AS n_articles,
    count(*) / sum(count(*)) OVER () AS share
FROM one_per_pmid WHERE doi <> ''
GROUP BY has_abstract, has_title, has_mesh, has_year
