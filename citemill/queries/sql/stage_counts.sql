-- The rows left after each stage of a publication.
WITH claims AS (
    SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file FROM citations
), one_per_doi AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY doi
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC) = 1
), one_per_pmid AS (
    SELECT * FROM one_per_doi
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC) = 1
)
SELECT 'staged' AS stage, count(*) AS n_rows FROM claims
UNION ALL SELECT 'one_per_doi', count(*) FROM one_per_doi
UNION ALL SELECT 'one_per_pmid', count(*) FROM one_per_pmid
UNION ALL SELECT 'with_doi', count(*) FROM one_per_pmid WHERE doi <> ''
