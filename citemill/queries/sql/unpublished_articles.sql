-- The articles without a published row, and the reason.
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
SELECT DISTINCT pmid,
    CASE WHEN pmid NOT IN (SELECT pmid FROM claims WHERE doi <> '') THEN 'never_had_doi'
        WHEN pmid NOT IN (SELECT pmid FROM one_per_doi WHERE doi <> '') THEN 'dois_taken'
        ELSE 'newest_without_doi' END AS reason
FROM claims
WHERE pmid NOT IN (SELECT pmid FROM one_per_pmid WHERE doi <> '')
