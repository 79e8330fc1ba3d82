-- What the two deduplication rules do with each revision.
WITH claims AS (
    SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file, record_no,
        coalesce(abstract <> '', false)::INT AS has_abstract,
        coalesce(title <> '', false)::INT AS has_title,
        coalesce(len(mesh) > 0, false)::INT AS has_mesh,
        coalesce(year <> '', false)::INT AS has_year
    FROM citations
), revisions AS (
    SELECT *, count(*) AS n_rows FROM claims GROUP BY ALL
), one_per_doi AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (
        PARTITION BY doi
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC,
            has_abstract DESC, has_title DESC, has_mesh DESC, has_year DESC, record_no DESC) = 1
), one_per_pmid AS (
    SELECT * FROM one_per_doi
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, pmid DESC, doi DESC) = 1
)
SELECT r.pmid, r.source_file, r.record_no, r.doi, r.n_rows,
    CASE WHEN r.doi = '' THEN 'no_doi'
        WHEN d.pmid <> r.pmid THEN 'doi_taken'
        WHEN (d.source_file, d.record_no) <> (r.source_file, r.record_no) THEN 'older_same_doi'
        WHEN p.doi <> r.doi THEN 'older_other_doi'
        ELSE 'published' END AS fate,
    CASE WHEN fate = 'doi_taken' THEN d.pmid END AS taken_by
FROM revisions AS r
JOIN one_per_doi AS d ON d.doi = r.doi
LEFT JOIN one_per_pmid AS p ON p.pmid = r.pmid
