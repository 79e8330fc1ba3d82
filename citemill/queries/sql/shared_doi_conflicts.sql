-- The DOIs that occur with several articles.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
)
SELECT lower(c.doi) AS doi, count(DISTINCT pmid) AS n_pmids,
    count(DISTINCT pmid) FILTER (lower(a.doi) = lower(c.doi)) AS n_current,
    min(pmid) AS min_pmid, max(pmid) AS max_pmid, max(c.date_revised) AS last_revised
FROM citations AS c
JOIN articles AS a USING (pmid)
WHERE c.doi <> ''
GROUP BY lower(c.doi)
HAVING n_pmids > 1
