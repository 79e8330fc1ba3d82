-- Coverage per DOI prefix and decade, with all subtotals.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), labelled AS (
    SELECT *,
        CASE WHEN regexp_matches(doi, '^10\.[0-9]+/') THEN split_part(doi, '/', 1) ELSE 'none' END
            AS publisher,
        CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year[:3] || '0' ELSE 'none' END AS period
    FROM articles
)
SELECT coalesce(publisher, 'all') AS prefix, coalesce(period, 'all') AS decade,
    count(*) AS n_articles,
    count(*) FILTER (abstract <> '') AS n_abstract,
    count(*) FILTER (title <> '') AS n_title,
    count(*) FILTER (len(mesh) > 0) AS n_mesh,
    count(DISTINCT nullif(journal_issn, '')) AS n_journals
FROM labelled
GROUP BY CUBE (publisher, period)
