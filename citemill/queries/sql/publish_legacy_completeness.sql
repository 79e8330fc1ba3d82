-- The completeness table of all-text rows, whose dates compare as text.
WITH claims AS (
    SELECT pmid, lower(doi) AS doi, date_revised, source_file,
        (abstract <> '')::INT AS has_abstract, (title <> '')::INT AS has_title,
        (length(mesh) > 2)::INT AS has_mesh, (year <> '')::INT AS has_year
    FROM legacy_citations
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
SELECT pmid, doi, has_abstract, has_title, has_mesh, has_year FROM one_per_pmid WHERE doi <> ''
