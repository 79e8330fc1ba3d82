-- The articles that get a different DOI, or none, when the two rules change places.
WITH claims AS (
    SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file FROM citations
), one_per_doi AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY doi
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC) = 1
), then_per_pmid AS (
    SELECT * FROM one_per_doi
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC) = 1
), one_per_pmid AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC) = 1
), then_per_doi AS (
    SELECT * FROM one_per_pmid WHERE doi <> ''
    QUALIFY row_number() OVER (
        PARTITION BY doi
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC) = 1
)
SELECT pmid, a.doi AS doi_first, b.doi AS latest_first
FROM (FROM then_per_pmid WHERE doi <> '') AS a
FULL JOIN then_per_doi AS b USING (pmid)
WHERE a.doi IS DISTINCT FROM b.doi
